"""Spark ML models trained on headlines, and tagging with pretrained models."""
