"""Fact tables built from daily documents, loaded by partition overwrite, upsert or full refresh."""
