"""Jobs: each reads the tables from a folder and returns a result DataFrame."""
