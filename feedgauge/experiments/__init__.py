"""Statistics for A/A and A/B tests, computed over distributed tables of experiment units."""
