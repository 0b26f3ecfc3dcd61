"""Shared building blocks for the other operators."""
