"""Jobs: named, runnable units that read a folder of tables and return a DataFrame."""
