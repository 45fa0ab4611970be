"""Lightweight models, each fitted from Spark aggregates over the full dataset in a fixed number of passes."""
