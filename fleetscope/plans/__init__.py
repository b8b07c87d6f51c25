"""Jobs that wire operators to exported tables: each takes (spark, export folder) and returns a DataFrame."""
