"""Readers for the feed's tables and decoders for its wire formats."""
