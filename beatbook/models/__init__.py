"""Scoring, classification, clustering and forecasting jobs trained on historical incidents."""
