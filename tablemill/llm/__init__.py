"""Text corpus preparation for language-model training: filtering, deduplication, tokenization and search.

The rest of the library does not depend on this package.
"""
