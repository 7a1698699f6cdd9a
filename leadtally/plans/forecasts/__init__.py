"""Models that predict lead conversion and card activation before the statements arrive."""
