"""Readers of the raw extracts and writers of the layer tables."""
