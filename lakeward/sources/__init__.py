"""Readers and writers for object stores, CSV files, the silver zone and tables."""
