"""Points in intervals, and their totals, against every pair; all rows are made up."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tradeflow.operators.intervals import BinnedIntervals, _whole_blocks, interval_totals
from tradeflow.plans.reconcile import candidate_matches

START = dt.datetime(2025, 5, 1)
SECOND = dt.timedelta(seconds=1)


def totals(spark, points, intervals):
    return interval_totals(
        spark.createDataFrame(points, "symbol string, at timestamp_ntz, value long, text string"),
        spark.createDataFrame(intervals, "symbol string, opened timestamp_ntz, closed timestamp_ntz"),
        key=["symbol"],
        time="at",
        start="opened",
        end="closed",
        measures={"n": (F.sum, F.lit(1)), "total": (F.sum, F.col("value")), "last": (F.max, F.col("text").cast("long"))},
    )


def test_totals_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    symbol = lambda: rng.choice(["AA"] * 8 + ["BB", None])
    points = [(symbol(), START + rng.randint(0, 3_000) * SECOND, rng.choice([None, 1, 5, -7]), str(i)) for i in range(2_000)]
    intervals = []
    for _ in range(300):  # some end before they start
        start = START + rng.randint(-50, 3_000) * SECOND
        intervals.append((symbol(), start, start + rng.choice([-5, 0, 3, 70, 600, 4_000]) * SECOND))
    expected = set()
    for name, start, end in intervals:
        inside = [p for p in points if name is not None and p[0] == name and start <= p[1] <= end]
        known = [p[2] for p in inside if p[2] is not None]
        if inside:
            expected.add((name, start, end, len(inside), sum(known) if known else None, max(int(p[3]) for p in inside)))
    found = [tuple(r) for r in totals(spark, points, intervals + intervals[:9]).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_totals_over_many_days(spark):
    rng = random.Random(6)
    hour = 3_600 * SECOND
    points = [(rng.choice("AB"), START + rng.randint(0, 1_500) * hour, rng.choice([None, 1, 5]), str(i)) for i in range(900)]
    intervals = [(rng.choice("AB"), start, start + rng.choice([0, 5, 6, 30, 300, 1_400]) * hour) for start in (START + rng.randint(-9, 1_500) * hour for _ in range(150))]
    inside = {i: [p for p in points if p[0] == i[0] and i[1] <= p[1] <= i[2]] for i in intervals}
    expected = {(*i, len(ps), sum(p[2] for p in ps if p[2]) or None, max(int(p[3]) for p in ps)) for i, ps in inside.items() if ps}
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    try:
        spark.conf.set(batch, "3")  # cells go on from batch to batch
        assert {tuple(r) for r in totals(spark, points, intervals).collect()} == expected
    finally:
        spark.conf.set(batch, before)


def test_values_outside_every_interval_are_not_read(spark):
    points = [("AA", START, 1, "1"), ("AA", START + 9 * SECOND, 1, "no number"), ("BB", START, 1, "no number")]
    found = totals(spark, points, [("AA", START, START + SECOND)]).collect()
    assert [tuple(r)[3:] for r in found] == [(1, 1, 1)]


def test_a_long_interval_is_made_of_few_blocks(spark):
    blocks = spark.range(1).select(F.explode(_whole_blocks(F.lit(5), F.lit(1_000_003), 10)).alias("b")).select("b.*").collect()
    assert len(blocks) <= 6 * 10
    held = sorted((b._block << 2 * b._level, (b._block + 1) << 2 * b._level) for b in blocks)
    assert held[0][0] == 5 and held[-1][1] == 1_000_003
    assert all(end == start for (_, end), (start, _) in zip(held, held[1:]))


def test_points_and_intervals_without_a_partner(spark):
    rng = random.Random(8)
    symbol = lambda: rng.choice(["AA", "AA", "BB", "CC", None])
    points = [(i, symbol(), START + rng.randint(0, 400) * 60 * SECOND) for i in range(150)]
    intervals = []
    for i in range(60):  # some end before they start
        start = START + rng.randint(-50, 450) * 60 * SECOND
        intervals.append((i, symbol(), start, start + rng.choice([-300, 0, 60, 900, 9_000]) * SECOND))
    layout = BinnedIntervals(
        spark.createDataFrame(points, "point long, of string, at timestamp_ntz"),
        spark.createDataFrame(intervals, "interval long, symbol string, opened timestamp_ntz, closed timestamp_ntz"),
        point_key="of", point_time="at", interval_key="symbol", start=F.col("opened"), end=F.col("closed"), bin_width=dt.timedelta(hours=1),
    )
    pairs = [(p[0], i[0]) for p in points for i in intervals if p[1] is not None and p[1] == i[1] and i[2] <= p[2] <= i[3]]
    assert sorted((r.point, r.interval) for r in layout.pairs().collect()) == sorted(pairs)
    assert sorted(r.point for r in layout.points_outside().collect()) == sorted({p[0] for p in points} - {p for p, _ in pairs})
    assert {r.interval for r in layout.intervals_with_points().collect()} == {i for _, i in pairs}


def test_candidate_matches_list_their_pairs_once(spark):
    deals = spark.createDataFrame([("AA", START, START + SECOND), ("BB", START, START)], "symbol string, deal_start timestamp_ntz, deal_exit timestamp_ntz")
    trades = spark.createDataFrame([(1, "AA", START, START), (2, "CC", START, START)], "id long, symbol string, open_msk timestamp_ntz, close_msk timestamp_ntz")
    found = candidate_matches(deals, trades)
    assert sorted((r.symbol, r.id, r.deal_start is None) for r in found.collect() if r.id) == [("AA", 1, False), ("CC", 2, True)]
    assert [r.symbol for r in found.collect() if r.id is None] == ["BB"]
    # finding the unpaired rows from the pairs would shuffle as many rows as there are pairs
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join Inner") == 1
