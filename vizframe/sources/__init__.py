"""Reading raw tables and writing plot-ready views."""
