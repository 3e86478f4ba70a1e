"""Shopper behaviour reports, implemented as DataFrame transformations."""
