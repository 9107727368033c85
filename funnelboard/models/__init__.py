"""Prediction and clustering models trained on the order history."""
