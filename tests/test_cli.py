"""The command line runs the batch jobs end to end from CSV exports."""

from __future__ import annotations

import os

from tessera.__main__ import main
from tessera.plans import movies
from tessera.session import scratch_dir


def test_window_means_once_from_the_command_line(spark):
    import json
    from datetime import datetime, timezone

    from pyspark.sql import functions as F

    from tessera.sources.topics import Topic, publish

    base = scratch_dir(spark, "cli-stream")
    start = datetime(2024, 1, 1, tzinfo=timezone.utc).timestamp()
    rows = [(i, start + s, json.dumps({"ts": datetime.fromtimestamp(start + s, timezone.utc).strftime("%Y-%m-%dT%H:%M:%S"), "device": d, "temp": t}))
            for i, (s, d, t) in enumerate([(0, "a", "10"), (20, "a", "20"), (75, "b", "5")])]
    df = spark.createDataFrame(rows, "offset long, t double, value string").coalesce(1)
    publish(df, Topic("source-events", path=f"{base}/topic"), partition=F.lit(0), offset=F.col("offset"), timestamp=F.timestamp_seconds("t"))
    main(["window-means", "--source-path", f"{base}/topic", "--checkpoint", f"{base}/ck", "--once", "--from-start", "--out", f"{base}/out", "--partitions", "2"])
    got = [(r.device, r.avg_temp) for r in spark.read.parquet(f"{base}/out").collect()]
    assert got == [("a", 15.0)]
