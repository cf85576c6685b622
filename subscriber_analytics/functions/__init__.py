"""Column-level functions: gender mapping, ages, age bands, similarity scoring and JSON rows."""
