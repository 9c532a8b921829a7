"""Stateless batch operators for DataFrames, topics and the sample table."""
