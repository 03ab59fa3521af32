"""Feeds and reporting parameters.

A *feed* is one of the provider's four record lists.  Live feeds carry tracked
flights (with actual times); scheduled feeds carry the plan.
"""

from __future__ import annotations

#: time fields of each feed; the first that can be parsed is the record's event time
EVENT_TIMES = {
    "arrivals": ("actual_in", "actual_on", "scheduled_in", "scheduled_on"),
    "departures": ("actual_out", "actual_off", "scheduled_out", "scheduled_off"),
    "scheduled_arrivals": ("scheduled_in", "scheduled_on"),
    "scheduled_departures": ("scheduled_out", "scheduled_off"),
}
#: all fields that an event time may come from
EVENT_FIELDS = ("actual_in", "actual_on", "scheduled_in", "scheduled_on",
                "actual_out", "actual_off", "scheduled_out", "scheduled_off")
LIVE_FEEDS = ("arrivals", "departures")
SCHEDULED_FEEDS = ("scheduled_arrivals", "scheduled_departures")

#: the twelve time fields of a flight record
TIME_FIELDS = ("scheduled_out", "estimated_out", "actual_out", "scheduled_off", "estimated_off", "actual_off",
               "scheduled_on", "estimated_on", "actual_on", "scheduled_in", "estimated_in", "actual_in")

#: the ten time fields kept on archive rows (runway estimates are not stored)
ARCHIVE_TIME_FIELDS = ("scheduled_in", "estimated_in", "actual_in", "scheduled_on", "actual_on",
                       "scheduled_out", "estimated_out", "actual_out", "scheduled_off", "actual_off")

#: daily report: live feeds look back one day, scheduled feeds look ahead one day
DAILY_WINDOW_SECONDS = 24 * 3600
#: trailing slice of covered time fetched again on live feeds, for late records
LIVE_REFETCH_BUFFER_SECONDS = 2 * 24 * 3600
#: delays within this many minutes either way count as on time
ON_TIME_TOLERANCE_MINUTES = 5
#: flights listed per route in map pop-ups
ROUTE_DETAIL_LIMIT = 10

# Display constants: the mark shown before highlighted counterparts, the dash
# for missing values and the fallback text for missing status or labels.
HIGHLIGHT_FLAG = "🇸🇪"
DASH = "—"
UNKNOWN = "Unknown"

# Map colours: hub marker, highlighted route, arrival route, departure route.
HUB_COLOR = "#111111"
HIGHLIGHT_COLOR = "orange"
ARRIVAL_COLOR = "blue"
DEPARTURE_COLOR = "green"
