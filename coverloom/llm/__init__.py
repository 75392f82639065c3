"""Text preprocessing for LLM training: extraction, scanning, filtering, deduplication, packing and token files."""
