"""Generic relational operators, table merges, nested-data normalisation and data-quality checks."""
