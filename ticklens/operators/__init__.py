"""Operators of the tick pipeline."""
