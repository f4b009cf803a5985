"""Jobs that process an archive of matrix files."""
