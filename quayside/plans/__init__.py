"""Batch jobs that publish tables or keep stored ones up to date."""
