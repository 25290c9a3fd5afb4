"""Column expressions shared by the pipeline and the reports."""
