"""Price list reports covering all services."""
