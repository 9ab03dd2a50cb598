"""Readers and writers for Parquet, CSV deliveries, JSON, the warehouse and scratch directories."""
