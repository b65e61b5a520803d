"""Approximate nearest neighbour search by inner product, using shifted Hilbert curves."""
