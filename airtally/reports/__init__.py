"""Audience reports on the extract table and the raw events: reach, frequency, paths and viewing."""
