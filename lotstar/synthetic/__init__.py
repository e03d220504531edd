"""Seeded synthetic extracts of any size, for testing cleansing and loading before real data arrives."""
