"""Column expressions shared by the operators: JSON, key references, crypto, paths."""
