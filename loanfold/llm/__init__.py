"""Text preprocessing for LLM training: filtering, deduplication, tokenization and sharding.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They read
no other columns unless documented, so extra columns cannot collide with their internal names.
Nothing else in the library depends on this package.
"""
