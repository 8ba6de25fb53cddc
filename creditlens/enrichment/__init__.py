"""Enrichment with user-supplied models: batched calls, sentiment and topic reports, generation."""
