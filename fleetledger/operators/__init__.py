"""Reusable DataFrame operators, parameterized by key and column names."""
