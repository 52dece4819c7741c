"""Idempotent batch jobs that run operators and write their outputs."""
