"""Datasets for the staffing dashboard, computed from the gold star schema."""
