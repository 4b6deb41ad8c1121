"""Crash-safe table writers that never delete existing data."""
