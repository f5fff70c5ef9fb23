"""Plans of the tick pipeline."""
