"""Column expressions for marketplace business definitions and exact arithmetic."""
