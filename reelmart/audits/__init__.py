"""Data quality audits: constraint validation and detection of anomalies that constraints miss."""
