"""Text-corpus preparation on Spark: cleaning, deduplication, mixing, tokens and archives."""
