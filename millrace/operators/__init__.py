"""Reusable, job-agnostic DataFrame transforms."""
