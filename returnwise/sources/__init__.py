"""Readers of the input tables and of delivered ERP export files."""
