"""Column expressions shared by operators and jobs (no DataFrame work here)."""
