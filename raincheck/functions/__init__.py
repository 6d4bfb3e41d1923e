"""Column expressions: dates, JSON documents, delimited text, places, geometry and numbers."""
