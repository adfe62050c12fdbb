"""Column functions that use only built-in Spark expressions and return null on invalid input."""
