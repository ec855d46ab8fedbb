"""Column expressions shared by the scans and the statistics."""
