"""Household electricity metering on Spark: ingest, price and analyse hub readings."""
