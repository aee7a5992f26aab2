"""Readers and writers for tables, match stores, datasets and models."""
