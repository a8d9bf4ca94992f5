"""Column expressions for dates, money, labels and text, using only built-in Spark functions."""
