"""Batch jobs that compose operators and write output tables. All are safe to rerun after an interruption."""
