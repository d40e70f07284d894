"""Composed jobs that read tables, run several operators and write results."""
