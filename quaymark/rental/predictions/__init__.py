"""Rules, scores and suggestions learned from the rental tables."""
