"""Scoring, segmentation, forecasting and recommendation models trained on the logs."""
