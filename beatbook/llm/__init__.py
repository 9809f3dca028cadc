"""Text preprocessing for language models: filtering, deduplication, tokenisation and layout.

Documents are rows with a `text` column and, where results refer to them, a bigint `doc_id`.
Operators that add columns overwrite any input column named like an output column and preserve all
others. Nothing else in the library imports this package.
"""
