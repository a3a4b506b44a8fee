"""Star schema tables built from the shop's source tables."""
