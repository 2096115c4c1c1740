"""Readers for stored tables, the text export and the rating feed."""
