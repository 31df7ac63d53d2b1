"""Column expressions shared by the operators: parsing, keys and formatting."""
