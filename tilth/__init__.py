"""Tilth: a farm-sensor data warehouse built on PySpark."""

__version__ = "0.1.0"
