"""Batch and streaming readers for topics, files, text lines and rate sources."""
