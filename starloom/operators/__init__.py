"""Reusable DataFrame transformations, parameterized by tables, columns and conditions."""
