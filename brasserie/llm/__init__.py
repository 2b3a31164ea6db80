"""Preparation of text corpora for training language models: Spark jobs over documents,
conversations and embeddings."""
