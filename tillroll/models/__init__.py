"""Models trained on transaction data.

Models that take a cutoff never train on rows after it, so those rows serve as a holdout set.
"""
