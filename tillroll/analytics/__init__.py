"""Analytics queries on the transaction table, one module per subject area.

As in the standard reports, duplicate records are counted like any other row unless a function
states that it deduplicates transactions.
"""
