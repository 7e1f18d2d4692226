"""Delivered feed lines (CSV files or landed tables) and layered tables."""
