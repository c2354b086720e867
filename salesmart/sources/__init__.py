"""Data sources and sinks: input tables, landed files, the warehouse and databases."""
