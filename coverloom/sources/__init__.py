"""Readers for input tables and label files, and writers for job output."""
