"""Column expressions and the chess-rules helper used inside tasks."""
