"""Text corpus preparation for language-model training: scoring, deduplication, scanning, mixing and packing.

Operators take documents with `doc_id` and `text` columns. They select only the columns they need, so extra
input columns never cause name collisions. Null text is treated as empty, and text is never truncated.
"""
