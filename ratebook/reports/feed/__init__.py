"""Data quality reports on the completeness and validity of the input feeds."""
