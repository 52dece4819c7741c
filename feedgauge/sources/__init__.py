"""Readers with declared schemas, and the jobs' output tables."""
