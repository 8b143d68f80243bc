"""Column functions built entirely from native Spark expressions that support codegen."""
