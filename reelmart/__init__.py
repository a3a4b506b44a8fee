"""A dimensional warehouse for a film-rental chain, built from Spark DataFrame jobs."""

__version__ = "0.1.0"
