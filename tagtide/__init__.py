"""Keyword feeds and text analytics for short social-media posts, on Apache Spark."""

__version__ = "0.1.0"
