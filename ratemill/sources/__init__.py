"""Readers for input tables, provider responses and CSV files, and the transports that fetch responses."""
