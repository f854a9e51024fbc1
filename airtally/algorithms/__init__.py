"""Join and grouping algorithms that Spark lacks, built from DataFrame operations.

All are domain-agnostic and exact. None sends a hot key to a single task or compares all pairs
within a group.
"""
