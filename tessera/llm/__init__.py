"""Preparation of text corpora for language-model training: archives, language, quality,
duplicates, benchmark leaks, chat formatting and tokenization."""
