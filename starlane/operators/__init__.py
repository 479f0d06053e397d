"""Reusable DataFrame operators; none knows about retail tables."""
