"""Corpus preprocessing for language model training: filtering, deduplication, scoring and mixing.

Nothing else in the library depends on this subpackage.
"""
