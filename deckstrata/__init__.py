"""A Bronze, Silver and Gold pipeline for a trading-card catalogue, written for Spark."""

__version__ = "0.1.0"
