"""Restartable batch jobs that maintain tables: the daily sales summary and the
stock balance rebuild."""
