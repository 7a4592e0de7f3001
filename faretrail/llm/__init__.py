"""Text corpus preprocessing for language-model training: filtering, deduplication, search and tokenization.

Documents are rows with `doc_id` and `text` columns. Operators read no other columns unless documented,
and extra columns may have any name. Each task processes its texts in small batches, so memory usage
depends on the longest single text rather than on the partition size.
"""
