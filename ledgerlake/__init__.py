"""A payments lakehouse on PySpark: batch loads, event streams, fraud analytics and policy search."""

__version__ = "0.1.0"
