"""Utilities for inspecting the scans in Spark query plans."""
