"""Product affinity analysis and the recommendations derived from it."""
