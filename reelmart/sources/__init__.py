"""Data sources and sinks: shop tables, published releases and scratch storage."""
