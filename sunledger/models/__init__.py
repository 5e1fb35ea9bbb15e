"""Fit, compare and explain AC power models."""
