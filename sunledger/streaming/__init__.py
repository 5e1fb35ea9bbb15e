"""Structured Streaming jobs. Their output does not depend on batch boundaries or restarts."""
