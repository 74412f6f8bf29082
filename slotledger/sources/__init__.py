"""Declared schemas, input readers, table storage and catalog registration."""
