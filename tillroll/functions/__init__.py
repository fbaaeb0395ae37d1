"""Column expressions shared by operators, dashboards and streams."""
