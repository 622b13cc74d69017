"""Readers, writers and table storage for the file formats used by a recommender system."""
