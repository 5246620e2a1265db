"""Batch jobs of the gallery platform, composed from the operators."""
