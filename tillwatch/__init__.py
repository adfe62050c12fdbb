"""Depletion and replenishment analytics for fleets of vending machines, on PySpark."""

__version__ = "0.1.0"
