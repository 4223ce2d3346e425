"""Spark jobs that load, clean and analyse geolocated police incident records."""

__version__ = "0.1.0"
