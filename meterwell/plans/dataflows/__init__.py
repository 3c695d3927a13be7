"""Feeds and reports for managed dataflow updates, their flows and the underlying event log."""
