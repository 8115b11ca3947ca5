"""Relational operators: latest row per key, keyed merge, conformance, validation."""
