"""Prediction, segmentation and effect estimation models trained on the fact table."""
