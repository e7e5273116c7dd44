"""Reports on compute catalog offerings and their regional availability."""
