"""Prediction and segmentation. Every model is trained on a period before the one it scores."""
