"""Defaults of the heart-rate monitor.

These are the monitor's published settings; every operator takes them as
keyword arguments so other series (other keys, windows, thresholds) can use
the same code.
"""

from __future__ import annotations

import datetime as _dt

# Monitor defaults: pool of beds, tick spacing and cap, end-marker gap and
# value, replay origin, window, watermark delay, threshold and run length.
POOL_SIZE = 30
TICK_SECONDS = 30
MAX_TICKS = 60
MARKER_GAP_SECONDS = 600
MARKER_VALUE = 70.0
ORIGIN = _dt.datetime(2026, 6, 14, 0, 0, 0, tzinfo=_dt.timezone.utc)
WINDOW = "2 minutes"
WATERMARK_DELAY = "4 minutes"
THRESHOLD = 100.0
CONSECUTIVE = 2
TRIGGER = "5 seconds"

# Arrival slots: the landing log is cut into slots of this length, counted
# from ORIGIN; each non-empty slot is one micro-batch of the live monitor.
ARRIVAL_SLOT_SECONDS = 30

# Column names of the reading stream.
KEY = "patient_id"
VALUE = "heart_rate"
TIME = "event_time"
AVG = "avg_hr"
