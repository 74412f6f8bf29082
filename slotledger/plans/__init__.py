"""Whole jobs: raw tables to bronze, silver, gold and reports, in batch or from storage."""
