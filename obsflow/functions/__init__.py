"""Column expressions shared by the operators, models and reports."""
