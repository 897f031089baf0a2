"""Batch jobs. Each takes input and output paths and reports its results."""
