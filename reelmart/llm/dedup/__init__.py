"""Exact and near-duplicate detection for texts and vectors."""
