"""PII detection and redaction for text. ``detector`` is the entry point."""
