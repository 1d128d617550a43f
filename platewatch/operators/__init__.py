"""Generic DataFrame operators. Columns and limits are passed as arguments, with no restaurant-specific
logic. Each operator is designed to handle heavily skewed keys."""
