"""Corpus preparation for language model training: filtering, deduplication, search, mixing and packing.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. They select only the columns they need, so extra
columns never cause name collisions, and empty input produces empty output. Null text is treated as empty.
Documents are keyed by id and text together: ids may be duplicated or null, and null ids sort last.
"""
