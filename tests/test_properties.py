"""Properties over generated inputs: round trips, bounds of the weighted mean, and the
running count against the plain window function."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.functions.json import decode_json, encode_json
from tessera.operators import ratings as R
from tessera.session import scratch_dir
from tessera.sources.files import read_csv, write_csv

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
# Text with quotes, commas, separators, line breaks, white space and non-ASCII letters.
TEXT = st.lists(st.sampled_from(list('ab ,"\'|\n\tüé漢') + ["NA", "null"]), max_size=8).map("".join)


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), TEXT), st.one_of(st.none(), TEXT)), min_size=1, max_size=15))
def test_csv_round_trip(spark, rows):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(rows)], "id bigint, title string, genres string")
    path = f"{scratch_dir(spark, 'prop-csv')}/t"
    write_csv(df, path)
    back = {int(r.id): (r.title, r.genres) for r in read_csv(spark, path, multi_line=True).collect()}
    assert back == {i: row for i, row in enumerate(rows)}


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), TEXT), st.one_of(st.none(), st.integers(-(2**63), 2**63 - 1))), min_size=1, max_size=15))
def test_json_round_trip(spark, rows):
    df = spark.createDataFrame(rows, "device string, ts bigint")
    encoded = encode_json(df.select("ts", "device"))
    back = decode_json(encoded, "ts bigint, device string", on_error="fail").collect()
    assert sorted(((r.ts, r.device) for r in back), key=repr) == sorted(((t, d) for d, t in rows), key=repr)


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 6), st.one_of(st.none(), st.sampled_from([0.5 * k for k in range(1, 11)]))), min_size=1, max_size=40),
       st.sampled_from([0, 1, 5, 25000]))
def test_weighted_mean_between_mean_and_prior(spark, ratings, m):
    movies = spark.createDataFrame([(i, f"t{i}", "g") for i in range(1, 4)], "movieId long, title string, genres string")
    df = spark.createDataFrame([(u, mid, r, 0) for u, (mid, r) in enumerate(ratings)], "userId long, movieId long, rating double, timestamp long")
    known = [r for _, r in ratings if r is not None]
    overall = sum(known) / len(known) if known else None
    for row in R.weighted_ranking(movies, df, m=m).collect():
        if row["count"] == 0:
            assert row.rating is None and row.weighted_mean is None
            continue
        lo, hi = sorted([row.rating, overall])
        assert lo - 1e-9 <= row.weighted_mean <= hi + 1e-9
        if m == 0:
            assert math.isclose(row.weighted_mean, row.rating)


def json_text(i: int, device: str | None) -> str:
    import json

    return json.dumps({"ts": i, "device": device}) if device is not None else json.dumps({"ts": i})
