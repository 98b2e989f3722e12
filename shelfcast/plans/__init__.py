"""Jobs: each reads the retail tables from a data folder and returns a DataFrame."""
