"""Frequent itemsets and association rules over baskets of integer items."""
