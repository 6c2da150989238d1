"""Encoding, training, tuning and explaining the demolition model."""
