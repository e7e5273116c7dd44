"""Fixed schemas of the tables that jobs read and publish."""
