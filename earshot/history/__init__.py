"""Ingestion of raw history service responses into the star schema."""
