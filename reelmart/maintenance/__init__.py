"""Table maintenance: inserts, upserts, history tracking, incremental merges, cascades and deletes.

These functions modify a `Draft`, which the caller publishes. They are idempotent: reapplying the
same input leaves the tables unchanged.
"""
