"""Batch jobs that chain operators to read, transform and write lakehouse tables."""
