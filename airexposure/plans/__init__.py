"""Jobs: each reads the input tables from a data folder and returns a result DataFrame."""
