"""Exact Jaccard similarity join on word shingles using parity sketches. Entry point: ``groups``."""
