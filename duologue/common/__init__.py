"""Shared, domain-independent utilities."""
