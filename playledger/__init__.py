"""A game market warehouse on Spark: builds a star schema and reports from sales and catalog data."""

__version__ = "0.1.0"
