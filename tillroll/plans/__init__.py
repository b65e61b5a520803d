"""Utilities for scalable query plans: lineage truncation, size checks and skew join salting."""
