"""Analytical reports over the input tables, grouped by subject."""
