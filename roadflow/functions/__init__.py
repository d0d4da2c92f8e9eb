"""Column expressions: pure, built-in Spark functions that stay in codegen."""
