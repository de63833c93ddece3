"""Enrichment models trained on the stored articles."""
