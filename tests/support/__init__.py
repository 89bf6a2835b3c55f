"""Test data builders, brute-force reference queries, and comparison helpers."""
