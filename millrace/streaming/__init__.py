"""Triggers, sinks and result tables for writing streaming DataFrames."""
