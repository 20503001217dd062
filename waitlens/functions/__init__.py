"""Column expressions shared by the operators: text cleaning, rounding, labels, p-values."""
