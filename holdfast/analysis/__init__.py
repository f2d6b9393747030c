"""Descriptive analysis of the mart, product usage and revenue."""
