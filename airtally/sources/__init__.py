"""Readers and writers for warehouse tables, materialized results, client lists and delivery files."""
