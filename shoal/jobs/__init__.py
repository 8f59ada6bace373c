"""Batch jobs that read input, write output and report their results."""
