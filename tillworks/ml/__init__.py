"""Churn models and customer segmentation on MLlib."""
