"""Readers and writers for input tables, CSV reports and job output directories."""
