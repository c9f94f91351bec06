"""Vendor invoice alerting on Spark, with supporting reports, tables, streams and models."""
