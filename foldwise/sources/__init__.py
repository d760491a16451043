"""Readers for tables, logs and CSV deliveries, and writers for results and checkpoints."""
