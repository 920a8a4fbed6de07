"""Reusable DataFrame transformations: casting, cleaning, and skew-resistant joins and ranking."""
