"""Duologue: Spark jobs for corpora of recorded two-person conversations."""

__version__ = "0.1.0"
