"""Spark batch and streaming jobs that rank and price product recommendations for an online shop."""

__version__ = "0.1.0"
