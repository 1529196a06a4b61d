"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, each operator reads the ``doc_id`` (integer) and ``text`` columns,
treats null text as empty, ignores all other columns, and returns no rows for empty input.
Nothing else in the library depends on this package.
"""
