"""Data quality checks, audits, quarantine handling and reports on source data issues."""
