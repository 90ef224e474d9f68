"""Readers of the raw inputs: monthly trip files and the zone lookup."""
