"""Column expressions shared by the operators: hexagonal grid cells and JSON field checks."""
