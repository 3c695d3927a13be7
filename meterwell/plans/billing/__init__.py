"""Billable usage, list prices, and what jobs, runs, failures and repairs cost."""
