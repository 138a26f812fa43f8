"""Reusable, source-agnostic DataFrame operators."""
