"""Text preprocessing for LLM training: filtering, deduplication, mixing and archives."""
