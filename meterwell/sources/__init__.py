"""Read landed tables and files, and write job output tables."""
