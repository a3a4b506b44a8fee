"""Keyword search over film titles and descriptions."""
