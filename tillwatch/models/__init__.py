"""Fitted models and optimisers: forecasts, risks, clusters, classifiers and schedule proposals."""
