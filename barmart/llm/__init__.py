"""Preprocessing of text corpora and embeddings for language model training.

Nothing else in the library depends on this package. Its operators follow these conventions:

- Operators that add columns preserve all rows and all other columns. An input column with the same
  name as an added column is overwritten.
- Texts are never truncated. They are processed in batches of about 1 MB, or one longer text.
- An empty input produces an empty result with the usual schema.
- Intermediate results are staged in the session's shared directory, so they survive executor loss.
"""
