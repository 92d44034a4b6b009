"""Operations on text corpora, embeddings and web pages that prepare training data for language models."""
