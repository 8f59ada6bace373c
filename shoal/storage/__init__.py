"""Output storage: scratch tables, versioned tables, text reports and member files."""
