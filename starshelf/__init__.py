"""Starshelf: leaderboards, trends, graphs and models over product reviews, on Apache Spark."""

__version__ = "0.1.0"
