"""Column expressions shared by the operators: ordering, type mapping."""
