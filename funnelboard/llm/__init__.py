"""Text corpus preprocessing for language-model training.

The operators take DataFrames with ``doc_id`` and ``text``; ``queries`` applies them to stored tables. Operators
that add columns overwrite any input column with the same name and preserve all others.
"""
