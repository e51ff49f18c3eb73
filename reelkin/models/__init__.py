"""Fitted models: rating factors, genre clusters, baselines and linear maps."""
