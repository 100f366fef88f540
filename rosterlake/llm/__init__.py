"""Operators that prepare text for training language models.

Documents are rows with ``doc_id`` and ``text`` columns. All operators treat null text as empty,
allow null or duplicate IDs, and accept extra columns of any name without collisions.
"""
