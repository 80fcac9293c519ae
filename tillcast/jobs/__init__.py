"""Batch entry points that read input tables and publish models, tables and reports."""
