"""Prepare crowdfunding campaign exports and predict campaign success with PySpark."""

__version__ = "0.2.0"
