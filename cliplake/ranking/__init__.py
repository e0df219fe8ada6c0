"""Relevance filtering, engagement scoring and the daily digest."""
