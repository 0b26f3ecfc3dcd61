"""Analyses of customers, sales, returns, payments and stock."""
