"""Text embeddings and similarity search."""
