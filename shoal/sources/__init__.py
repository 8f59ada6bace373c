"""Readers for stored tables and raw text input formats."""
