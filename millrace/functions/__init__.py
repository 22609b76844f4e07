"""Column expressions, plus Arrow kernels for the few operations that have no Spark built-in."""
