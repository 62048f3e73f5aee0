"""Fault-tolerant Structured Streaming jobs that can restart after a stop or crash at any point."""
