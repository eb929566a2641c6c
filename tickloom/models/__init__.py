"""Models trained on the quote archive."""
