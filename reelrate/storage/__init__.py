"""Storage and failure recovery for intermediate tables and job outputs."""
