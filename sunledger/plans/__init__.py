"""Batch jobs that connect operators to stored inputs and outputs. Every job is safe to rerun after a failure."""
