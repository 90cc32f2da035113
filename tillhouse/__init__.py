"""A layered retail sales data warehouse and business reports, built on PySpark."""

__version__ = "0.1.0"
