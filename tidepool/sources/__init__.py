"""Readers for the shop's inputs: topic tables, text logs, CSV files and JDBC tables."""
