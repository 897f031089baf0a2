"""Classifier feature engineering, training, tuning and model persistence as weight tables."""
