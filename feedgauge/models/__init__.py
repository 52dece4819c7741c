"""Models fitted to the logs: CTR distributions, churn, traffic, uplift and user segments."""
