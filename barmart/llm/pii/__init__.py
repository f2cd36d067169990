"""PII detection and redaction using regex patterns and gradient-boosted trees.

Detection is a single SQL expression per document, with no shuffle and no Python on executors.
"""
