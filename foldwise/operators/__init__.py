"""Reusable DataFrame transformations that are table-agnostic and write no output."""
