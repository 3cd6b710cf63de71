"""Operators that prepare text, chats and vectors for training language models.

Nothing else in the library imports this subpackage. ``jobs`` holds one
function per job over a folder of tables; the other modules hold the
operators, which take and return DataFrames.
"""
