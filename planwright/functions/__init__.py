"""Column expressions for text, numbers and dates. None of them raises on invalid values."""
