"""Shopper behaviour models, trained and applied with Spark ML."""
