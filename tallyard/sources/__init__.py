"""Readers and writers for the retail tables, CSV files, stored tables, databases and scratch space."""
