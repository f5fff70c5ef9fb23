"""Functions of the tick pipeline."""
