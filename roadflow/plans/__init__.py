"""Jobs and queries over a data folder: each reads its tables and returns a DataFrame."""
