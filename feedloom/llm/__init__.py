"""Preparing text corpora for language models: counting, cleaning, scoring and mixing documents."""
