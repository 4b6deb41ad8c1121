"""Readers for input tables and raw files, and catalog helpers."""
