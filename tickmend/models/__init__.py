"""Models that train on historical events and score later ones."""
