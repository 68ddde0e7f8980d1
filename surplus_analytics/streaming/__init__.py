"""Structured Streaming jobs over the claims table and the change feeds."""
