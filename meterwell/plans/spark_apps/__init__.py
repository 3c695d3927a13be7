"""Spark applications on the platform: their jobs, stages, tasks, executors and cached RDDs."""
