"""Column expressions shared by the operators: parsing, cell arithmetic, scores."""
