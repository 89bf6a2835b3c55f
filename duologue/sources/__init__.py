"""Readers for tables, metadata files and media stores."""
