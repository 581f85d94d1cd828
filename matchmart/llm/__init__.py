"""Operators that prepare a text corpus for training language models.

Each takes documents as a DataFrame with an integer ``doc_id`` and a ``text`` column. It reads only
its documented columns, so other columns may have any names.
"""
