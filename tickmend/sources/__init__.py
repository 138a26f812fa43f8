"""Readers that parse staged tables, landing files, live polls and logs into typed rows."""
