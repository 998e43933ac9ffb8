"""Cleaning, storing and reporting on hourly wearable-sensor readings with Spark."""

__version__ = "0.1.0"
