"""Preparing text for language-model training: filters, de-duplication, formatting, scoring and mixing."""
