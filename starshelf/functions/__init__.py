"""Reusable column expressions for review dates, ratings and text."""
