"""Column expressions for parsing cells, extracting fields from descriptions and aggregating amounts."""
