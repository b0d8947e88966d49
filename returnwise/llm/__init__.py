"""Operators that prepare text corpora, conversations and embeddings for language-model training."""
