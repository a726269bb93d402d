"""Composed batch jobs that read tables, run operators and write results."""
