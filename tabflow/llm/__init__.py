"""Prepare text corpora for language-model training: score, deduplicate, clean, mix and shard.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``; mixing
and sharding also read ``source``. Other columns may have any name and never collide with an
operator's internal columns. Nothing else in the library depends on this package.
"""
