"""Mix potentially overlapping data sources according to target weights."""
