"""Declared schemas of the inputs, messages and outputs.

Every schema is a DDL string so that it reads the same in Python and SQL.
"""

from __future__ import annotations

# Movie catalog and ratings, typed.
MOVIES = "movieId bigint, title string, genres string"
RATINGS = "userId bigint, movieId bigint, rating double, timestamp bigint"

# Telemetry lines as a headered CSV gives them: every column is text.
READING_COLUMNS = ["ts", "device", "co", "humidity", "light", "lpg", "motion", "smoke", "temp"]
READINGS_TEXT = ", ".join(f"{c} string" for c in READING_COLUMNS)
SENSOR_NUMBERS = ["co", "humidity", "lpg", "smoke", "temp"]
SENSOR_FLAGS = ["light", "motion"]

# A telemetry event on the wire: ISO-8601 event time, every other value quoted text.
TELEMETRY_EVENT = (
    "ts timestamp, device string, co string, humidity string, light string, "
    "lpg string, motion string, smoke string, temp string"
)
# Narrow device events: untimed, and timed with epoch milliseconds.
DEVICE_EVENT = "device string"
TIMED_DEVICE_EVENT = "ts bigint, device string"
# Outputs of the running counts, as published.
DEVICE_TOTAL = "device string, total_count bigint"
TIMED_DEVICE_COUNT = "ts bigint, device string, device_count bigint"

# A message-topic record, the layout a Kafka source delivers.
TOPIC_RECORD = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)
