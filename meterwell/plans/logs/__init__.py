"""Cluster logs: Spark driver, executor, event and init script files, collected line by line."""
