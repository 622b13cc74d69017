"""Structured Streaming jobs that incrementally update histories, features and metrics."""
