"""Shared test utilities: data builders, naive reference implementations and comparison helpers."""
