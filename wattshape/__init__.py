"""Household electricity load profiles, load-shape groups and group inference on Apache Spark."""

__version__ = "0.1.0"
