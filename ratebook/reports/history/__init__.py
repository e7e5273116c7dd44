"""Reports on offer and price changes across snapshots."""
