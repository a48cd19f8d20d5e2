"""Stored table definitions and the jobs that update them."""
