"""Reusable DataFrame plans that keep tasks small regardless of key skew."""
