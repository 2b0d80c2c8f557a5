"""Reusable column expressions that the operators are built from."""
