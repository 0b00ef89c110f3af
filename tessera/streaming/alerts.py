"""Alerts on a stream of messages when a device falls silent, and when it is back.

All times are those at which the broker took a message. The stream's watermark is the latest of them, so a silence is
reported while it lasts, as soon as any message shows that its time is up.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

ALERT = "device string, silent_since bigint, event string, at bigint"


def silence_alerts(records: DataFrame, device: str, limit_seconds: int = 60, time: str = "timestamp") -> DataFrame:
    """Rows (device, silent_since, event, at) for every silence of more than ``limit_seconds``.

    A row with a null ``device`` is no sign of life, but moves the clock. ``silent`` comes at the last sign plus the
    limit, ``back`` at the next sign, if any. A sign older than the last one known of its device is passed over.
    """
    limit = int(limit_seconds) * 1_000_000

    def ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # No silence fits between two signs of one period, so its first and last one tell all.
        for messages in batches:
            signs = messages.dropna(subset=["device", "at"])
            span = signs.groupby(["device", signs["at"] // limit])["at"].agg(["min", "max"]).reset_index("device")
            kept = pd.concat([span[["device", end]].set_axis(["device", "at"], axis=1) for end in ("min", "max")]).drop_duplicates()
            yield kept.assign(clock=pd.NaT)
            yield pd.DataFrame({"device": [None], "at": [None], "clock": [messages["time"].max()]})

    def judge(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if key[0] is None:
            return
        last, silent = state.get if state.exists else (None, False)
        found = []
        if state.hasTimedOut:
            silent = True
            found.append((last, "silent", last + limit))
        else:
            for at in sorted({int(at) for batch in batches for at in batch["at"]}):
                if last is not None and at <= last:
                    continue
                if last is not None and not silent and at - last > limit:
                    silent = True
                    found.append((last, "silent", last + limit))
                if silent:
                    silent = False
                    found.append((last, "back", at))
                last = at
        state.update((last, silent))
        if not silent:
            state.setTimeoutTimestamp(max((last + limit) // 1000, state.getCurrentWatermarkMs()))
        rows = pd.DataFrame(found, columns=["silent_since", "event", "at"])
        rows.insert(0, "device", key[0])
        yield rows

    timed = records.select(F.col(device).alias("device"), F.unix_micros(time).alias("at"), F.col(time).alias("time"))
    # Only the rows without a device move the watermark. Signs have no clock, so none is dropped as late.
    signs = timed.mapInPandas(ends, "device string, at bigint, clock timestamp").withWatermark("clock", "0 seconds")
    alerts = signs.groupBy("device").applyInPandasWithState(judge, ALERT, "last bigint, silent boolean", "append", GroupStateTimeout.EventTimeTimeout)
    return alerts.select("device", F.timestamp_micros("silent_since").alias("silent_since"), "event", F.timestamp_micros("at").alias("at"))
