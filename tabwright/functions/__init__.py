"""Column expressions for text, dates and numbers."""
