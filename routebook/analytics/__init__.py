"""Analytics over the full history of the source extracts."""
