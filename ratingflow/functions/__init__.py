"""Column expressions shared by the operators: clamping, display text, JSON field typing, gauge values."""
