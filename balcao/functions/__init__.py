"""Column expressions for money, dates, labels and text, using only built-in Spark functions."""
