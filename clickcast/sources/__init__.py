"""Readers for logs and tables, and writers for predictions, features and versioned state."""
