"""Job runs and their tasks, derived from polled snapshots."""
