"""Near-duplicate document detection using the Jaccard similarity of word shingles."""
