"""Language identification using prediction by partial matching (PPM)."""
