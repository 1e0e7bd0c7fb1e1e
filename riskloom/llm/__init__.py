"""Prepare text corpora for language-model training: classify, deduplicate, scrub and pack.

Nothing else in the library depends on this package.
"""
