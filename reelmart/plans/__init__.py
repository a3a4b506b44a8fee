"""Multi-step load pipelines that publish their tables atomically, and the SQL interface."""
