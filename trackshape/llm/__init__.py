"""Operators that prepare text corpora: counting, formatting, filtering, deduplication and mixing."""
