"""Column expressions for the row-level logic shared by operators."""
