"""Raw inputs: declared schemas, loading and writing of tables."""
