"""Descriptive analyses of ratings, implemented as DataFrame transformations."""
