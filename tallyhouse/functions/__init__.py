"""Column expressions shared by the staging, dimension and mart code."""
