"""Prepare a text corpus for training language models: filter, deduplicate, score, mix, tokenize and pack it.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Null text is treated as empty, and empty input gives
empty output. Even a very long text is processed whole, so it must fit in one task's memory. Extra columns may have any
names: operators either ignore them or pass them through unchanged.

``queries`` applies each operator to a directory of tables. Nothing else in the library depends on this package.
"""
