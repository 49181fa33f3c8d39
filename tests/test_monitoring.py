import datetime as dt

import pandas as pd

from fieldstone.operators import series

UTC = dt.timezone.utc


def brute_incidents(rates: pd.DataFrame, threshold=3072.0, needed=5, period=60, auto_close=1800):
    """Walk each series' buckets in time order, as the policy defines incidents."""
    out = []
    for inst, g in rates.sort_values("bucket_start").groupby("instance_id"):
        open_at, last_end, last_breach, run = None, None, False, 0
        for b, rate in zip(g.bucket_start, g.rate):
            start = b.timestamp()
            breach = rate > threshold
            if open_at is not None:
                if start - last_end >= auto_close:
                    out.append((inst, open_at, last_end + auto_close, "no_data")); open_at, run = None, 0
                elif not breach:
                    out.append((inst, open_at, start + period, "recovered")); open_at = None
            if open_at is None:
                if breach:
                    run = run + 1 if (last_breach and last_end == start) else 1
                    if run == needed:
                        open_at = start + period
                else:
                    run = 0
            last_end, last_breach = start + period, breach
        if open_at is not None:
            out.append((inst, open_at, last_end + auto_close, "no_data"))
    return sorted(out)


def _points(spark, rows):
    return spark.createDataFrame([(dt.datetime(2026, 3, 2, tzinfo=UTC) + dt.timedelta(seconds=s), "a", v) for s, v in rows],
                                 "ts timestamp, instance_id string, value long")


def test_rates_with_reset_late_points_and_gap(spark):
    # Made-up counter: rises 60/s, resets to 0 at 150 s, silent 150-600 s; rows out of order.
    rows = [(0, 0), (30, 1800), (60, 3600), (90, 5400), (150, 0), (120, 7200), (600, 100), (630, 1900)]
    rates = series.align_rate(_points(spark, rows), ["instance_id"], 60).orderBy("bucket_start").collect()
    got = [(int(r.bucket_start.timestamp()) % 3600, r.rate) for r in rates]
    # bucket 0: +1800 (30 s); bucket 60: +1800 +1800; bucket 120: +1800, reset delta 0; bucket 600: 100 (after gap), 1800
    assert got == [(0, 30.0), (60, 60.0), (120, 30.0), (600, 1900 / 60)]


def test_exact_threshold_is_not_a_breach_and_runs_need_five(spark):
    base = dt.datetime(2026, 3, 2, tzinfo=UTC)
    rates = spark.createDataFrame(
        [("a", base + dt.timedelta(minutes=i), r) for i, r in enumerate([3073.0] * 4 + [3072.0] + [3073.0] * 5)],
        "instance_id string, bucket_start timestamp, rate double")
    runs = series.sustained_runs(rates, ["instance_id"], 3072.0, 300).collect()
    assert len(runs) == 1 and runs[0].buckets == 5
    assert runs[0].fires_at == runs[0].run_end
    inc = series.incidents(rates, ["instance_id"], 3072.0, 300, 1800).collect()
    assert len(inc) == 1 and inc[0].close_reason == "no_data"
