"""Outputs: sorted CSV files, serving records and the serving store."""
