"""Data profiling, validation and quarantine of invalid rows."""
