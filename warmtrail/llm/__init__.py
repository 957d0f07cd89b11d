"""Prepare a text corpus for language-model training: filter, deduplicate, mix and pack it."""
