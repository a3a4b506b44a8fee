"""Star schema reports, plus listings and sales totals built from the source tables."""
