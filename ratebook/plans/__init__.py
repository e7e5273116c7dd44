"""Batch jobs that build and publish tables."""
