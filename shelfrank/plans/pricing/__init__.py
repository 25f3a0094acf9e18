"""Promotional pricing and its impact on revenue."""
