"""Readers for source tables, sets of CSV files and filesystem folders."""
