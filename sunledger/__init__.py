"""Sunledger: integrate, clean, model and report on solar-plant telemetry with Spark."""

__version__ = "0.1.0"
