"""Structured Streaming jobs that land webhook deliveries and spend files incrementally."""
