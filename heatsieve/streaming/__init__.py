"""Structured Streaming jobs, their sinks, and utilities to start, monitor and stop them."""
