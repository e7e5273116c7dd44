"""Models fitted to the catalog, the price feed and the price history."""
