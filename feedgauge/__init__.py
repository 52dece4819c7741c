"""Product analytics and experiment analysis on Spark, for an app with a feed and a messenger."""

__version__ = "0.1.0"
