"""Household-level TV advertising exposures on Spark: load, deliver, validate and analyse them."""

__version__ = "0.1.0"
