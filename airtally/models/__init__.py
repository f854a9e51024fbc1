"""Models fitted to the viewing data: predictions, segments, weights and media plans."""
