"""Readers for the raw input tables, in batch and as streams."""
