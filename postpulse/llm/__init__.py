"""Operators that clean, deduplicate, tokenize and pack text for training language models."""
