"""End-to-end jobs that read the warehouse, update tables and write partner delivery files."""
