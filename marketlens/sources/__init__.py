"""Readers for topic logs, the watchlist, quote-service responses and commits."""
