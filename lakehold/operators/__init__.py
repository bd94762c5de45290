"""Operators: reusable DataFrame -> DataFrame building blocks of the lakehouse jobs."""
