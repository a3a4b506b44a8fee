"""Assemble documents into a training mixture and fixed-length sequences."""
