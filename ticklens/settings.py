"""Fixed vocabulary of the tick pipeline: horizons, grid, lateness and wire texts."""

from __future__ import annotations

# Horizon labels with their lengths in seconds, in the order records list them.
HORIZONS: tuple[tuple[str, int], ...] = (
    ("30s", 30),
    ("1m", 60),
    ("5m", 300),
    ("15m", 900),
    ("30m", 1800),
    ("1h", 3600),
)
HORIZON_LABELS: tuple[str, ...] = tuple(label for label, _ in HORIZONS)

# Window ends sit on a grid of this many seconds since the epoch; panes have the same width.
SLIDE_SECONDS = 10

# Ticks are stamped on a grid of this many milliseconds.
TICK_PRECISION_MS = 100

# First-passage look-ahead in seconds; also the value reported when nothing is found.
PASSAGE_SECONDS = 20

# Event-time lateness allowed by the streaming jobs.
MOVING_LATENESS = "10 seconds"
ZSCORE_LATENESS = "2 minutes"

# Wire marker for a deviation that is undefined (one tick), and the warning sent with it.
UNDEFINED_SENTINEL = -1.0
WARNING_PREFIX = "Warning: not enough data for window "

# Stored documents go to one collection per horizon, named with this prefix plus the label.
COLLECTION_PREFIX = "price-zscore-"

# Zone that the original scorer assumed for its wall clock.
DEFAULT_LOCAL_ZONE = "Asia/Ho_Chi_Minh"

MICROS_PER_SECOND = 1_000_000
