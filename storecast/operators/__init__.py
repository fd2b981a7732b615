"""Lazy DataFrame transformations that each process all series at once."""
