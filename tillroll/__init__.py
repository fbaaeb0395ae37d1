"""Spark jobs for an online grocer's order and basket analytics."""

__version__ = "0.1.0"
