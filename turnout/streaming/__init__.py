"""Structured Streaming jobs that keep the match table and utilization figures current."""
