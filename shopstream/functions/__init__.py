"""Column expressions shared by the operators: JSON validation and field rules, exact sums, text formats."""
