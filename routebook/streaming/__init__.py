"""Structured Streaming jobs that consume the change feed of the channel code lists.

Every job stores its checkpoint in the warehouse and resumes from it on restart.
"""
