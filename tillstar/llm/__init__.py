"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, an operator takes a DataFrame of *documents* with an integer
``doc_id`` and a ``text`` column. It reads only its documented columns, so other columns can have
any name. Null text is treated as empty, text is never truncated, and an empty input produces an
empty result.
"""
