"""Validate and load incoming batches, and keep the stored tables up to date."""
