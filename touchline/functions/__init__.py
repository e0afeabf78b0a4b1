"""Column expressions shared by the jobs, including selectors over flattened pages."""
