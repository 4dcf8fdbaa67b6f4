"""Column expressions shared by the operators, made of built-in Spark functions only."""
