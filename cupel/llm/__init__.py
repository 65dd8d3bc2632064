"""Operators that prepare a text corpus for training a language model.

Each takes a DataFrame with an integer ``doc_id`` and a string ``text``. Both are nullable, and duplicate rows
are allowed. Operators that add columns overwrite existing columns of the same name and pass all others
through. Empty input produces an empty result with the usual schema.
"""
