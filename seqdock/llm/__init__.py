"""Operators for preparing language-model training text, and the jobs that run them."""
