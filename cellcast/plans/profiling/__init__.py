"""Data profiling: column statistics, value counts and distributions."""
