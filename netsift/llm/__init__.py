"""Prepare text corpora for LLM training: language ID, deduplication, scrubbing, mixing, packing and archiving.

Operators read only their documented columns, usually the integer ``doc_id`` and ``text``, so extra input columns
never cause name collisions. Empty input produces empty output. Nothing else in netsift imports this package.
"""
