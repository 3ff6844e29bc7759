"""Operators that clean, tokenize and pack text corpora for language-model training."""
