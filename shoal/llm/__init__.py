"""Operators that turn a raw text corpus into training data for language models.

Input documents are a DataFrame with an integer ``doc_id`` column and a ``text`` column. Other columns may have any
name: reporting operators ignore them, and filtering operators pass them through unchanged.
"""
