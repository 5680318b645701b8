"""Column expressions shared by the transforms, rules and jobs."""
