"""Operators that prepare a text corpus for training language models.

Each module holds one operator over DataFrames with the columns ``doc_id`` and
``text`` (or vectors); ``jobs`` applies them to a folder of tables.
"""
