"""Streaming of the tick pipeline."""
