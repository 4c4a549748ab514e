"""Ranking models and their distributed training algorithms."""
