"""Translate, merge, score and profile multilingual image-caption tables on Spark."""

__version__ = "0.1.0"
