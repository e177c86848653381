"""Spark pipelines for cardiovascular screening data, from CSV ingestion to risk predictions with explanations."""

__version__ = "0.1.0"
