"""Document quality scores for filtering training data."""
