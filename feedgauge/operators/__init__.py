"""DataFrame transformations for product analytics."""
