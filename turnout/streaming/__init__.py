"""Structured Streaming jobs that keep tables up to date between weekly runs.

Each job takes a streaming DataFrame and returns the started query. By default it processes all available input
and stops; pass a trigger interval to keep it running. A job resumes when restarted with the same checkpoint
location, and duplicate, late or out-of-order rows do not change the result.
"""
