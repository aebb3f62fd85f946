"""Structured Streaming jobs over the card file feed."""
