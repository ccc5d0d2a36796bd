"""Reports on the legacy table and the star schema. Each report takes DataFrames and returns a DataFrame."""
