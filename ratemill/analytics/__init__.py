"""Exact analyses of exchange rates, macroeconomic indicators and the relationships between them."""
