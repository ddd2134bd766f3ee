"""Text corpus preprocessing for language model training: cleaning, deduplication, mixing, encoding and sharding."""
