"""Operators on the friend graph."""
