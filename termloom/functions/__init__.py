"""Column expressions. Nothing here runs a job or looks at more than one row."""
