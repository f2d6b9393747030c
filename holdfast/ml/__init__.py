"""Churn model features, training, evaluation and experiments, built on Spark ML."""
