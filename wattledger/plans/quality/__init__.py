"""Data quality checks that report problems in the input data and their cost impact."""
