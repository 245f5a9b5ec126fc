"""Spark jobs for feeds of short posts, streams of exchange orders and sensor telemetry."""

__version__ = "0.1.0"
