"""Reports for the commercial, customer and pricing directors.

Every report takes a SparkSession and a source (an export directory or a warehouse) and returns
a DataFrame. Rows are unordered; where order matters, the report includes a rank or order column.
"""
