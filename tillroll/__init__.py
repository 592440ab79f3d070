"""Retail analytics on Spark: purchasing margins, product scope, basket
lines, customer segments and store reference data for a multi-country
grocery warehouse extract."""

__version__ = "0.1.0"
