"""Named jobs over a folder of tables: each function takes (spark, folder) and returns a DataFrame."""
