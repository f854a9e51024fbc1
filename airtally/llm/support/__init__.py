"""Shared utilities for the corpus operators: task-local array and text helpers, and Spark job steps."""
