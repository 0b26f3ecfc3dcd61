"""DataFrame transformations. Thresholds, statuses and dates are passed as parameters."""
