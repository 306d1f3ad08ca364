"""Readers of the input tables and writers of the outputs."""
