"""Column expressions shared by the operators: count readings, dates, geometry, hashing."""
