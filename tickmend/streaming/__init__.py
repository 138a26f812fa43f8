"""Structured Streaming jobs over live polls, ticks, flags and logs."""
