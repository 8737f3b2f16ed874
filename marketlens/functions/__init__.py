"""Column expressions shared by the operators (JSON, time, text, scoring)."""
