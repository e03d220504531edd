"""Batch jobs that stage extracts, load the star schema and export it."""
