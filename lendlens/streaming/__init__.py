"""Structured Streaming jobs that incrementally update decisions, features and monitoring metrics."""
