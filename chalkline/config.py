"""Shared constants: producer ids, time zones and report defaults.

Producer ids, tenant ids, cut-off dates and offsets are parameters of the
jobs; these are only their defaults.
"""

from __future__ import annotations

import datetime as dt

# Producing applications (context.pdata.id) and their sub-ids (context.pdata.pid).
APP = "org.demo.app"
PORTAL = "org.demo.portal"
DESKTOP = "org.demo.desktop"
BOT = "org.demo.bot"
LMS = "org.demo.lms"
PRODUCERS = (APP, PORTAL, DESKTOP, BOT, LMS)
PLAY_PRODUCERS = (APP, PORTAL, DESKTOP)

APP_PID = "learner.app"
BOT_PID = "learner.bot"

# Local reporting time zone: UTC+05:30, as a fixed offset in seconds.
LOCAL_OFFSET_SECONDS = 5 * 3600 + 30 * 60

# Default reporting window of the telemetry reports (both ends included).
DEFAULT_START = dt.date(2024, 1, 1)
DEFAULT_END = dt.date(2024, 2, 4)
DEFAULT_AS_OF = dt.date(2024, 2, 5)

# Organisation whose content is reported apart in the segment report and
# whose content creation is left out of the load counters.
DEFAULT_ORG_ID = "01269878389000000000000"

# Largest message the replay topic accepts, in bytes.
MAX_MESSAGE_BYTES = 1_000_000

# Precision of the distinct-count sketches: 2**12 registers.
SKETCH_LG_K = 12


def as_date(value) -> dt.date:
    """Accept a date, a datetime or ISO text and return a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
