"""Change audit of who edited which entry across thirty catalogs, in a single unified table."""
