"""Column expressions shared by tables and streams."""
