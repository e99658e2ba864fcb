"""Column expressions: losses, tokens, feature terms and sparse vectors."""
