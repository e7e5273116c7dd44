"""Readers for the input tables and the JSON documents they contain."""
