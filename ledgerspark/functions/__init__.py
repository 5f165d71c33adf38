"""Column expressions for dates, amounts, text, vectors, scores and categories."""
