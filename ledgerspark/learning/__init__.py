"""Models built on description embeddings: classification, clustering and similarity search."""
