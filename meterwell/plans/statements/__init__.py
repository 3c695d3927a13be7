"""Process ad hoc SQL statement results, which arrive as rows of string cells."""
