"""Operators for preparing language-model training corpora: deduplication, filtering, search and mixing.

Nothing else in the library imports this subpackage.
"""
