"""Deterministic estimates and small models built on the cleaned tables."""
