"""Column expressions: every function takes and returns ``Column`` objects
built from ``pyspark.sql.functions``, so they stay inside whole-stage codegen."""
