"""Master datasets, rebuilt daily from the source extracts and published as a full refresh."""
