"""Tokenization, token counting and token id storage."""
