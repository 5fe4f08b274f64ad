"""Column expressions for text, time and money, using only built-in Spark functions (no UDFs)."""
