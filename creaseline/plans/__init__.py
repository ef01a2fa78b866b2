"""Jobs: each reads the input tables from a folder, runs operators, writes what
it must and returns its result as a DataFrame."""
