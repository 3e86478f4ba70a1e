"""Shopper behaviour analytics on PySpark, from raw event messages to reports and models."""

__version__ = "0.1.0"
