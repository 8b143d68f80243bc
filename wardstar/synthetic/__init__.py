"""Synthetic uploads of any size, for load testing without real patient data."""
