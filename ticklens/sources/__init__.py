"""Sources of the tick pipeline."""
