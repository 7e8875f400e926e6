"""Jobs: each reads the tables of a data folder, runs one query and returns its rows."""
