"""Text corpus preparation for language model training: cleaning, deduplication, mixing, encoding.

Operators that add columns overwrite any input column with the same name and preserve all others.
Nothing else in the library depends on this package.
"""
