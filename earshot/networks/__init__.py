"""Graph analysis of artists, genres and listeners, based on shared credits and listening activity."""
