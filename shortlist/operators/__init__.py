"""Skew-resistant DataFrame transformations."""
