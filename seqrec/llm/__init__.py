"""Training data preparation for language models: filter, deduplicate, mix, pack and tokenize a text corpus."""
