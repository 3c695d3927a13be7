"""Plans for SQL warehouse queries, built from polled query history snapshots."""
