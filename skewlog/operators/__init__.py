"""Table jobs built from Spark's built-in operators."""
