"""Output sinks: a warehouse directory, scratch space and a database."""
