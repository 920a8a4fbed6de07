"""Cuadre: load, clean, reconcile and report sales records on Apache Spark."""

__version__ = "0.1.0"
