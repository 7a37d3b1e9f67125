"""One-to-one pairing of screener deals with ledger trades, closest first.

The reconciliation report lets one trade win several deals. Here each deal and
each trade is used once: of all pairs within the tolerance band the closest is
kept, then the closest of those that share no deal or trade with it, and so on.

The pairs themselves are never listed. Along the time line of a symbol, the
closest deal and trade that are still free always stand next to each other, so
each task walks its stretch of time with a heap of neighbours. What might prefer
a partner beyond the ends of its stretch is left to the next round, in which
fewer and longer stretches meet. Only trades that open in the later part of a
long deal, farther from its start than the band reaches, remain; they are paired
in rounds that keep every pair which is the best for both its deal and its trade.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.config import ReconcileParams
from tradeflow.functions.timecols import micros, micros_since_epoch, ntz_literal, seconds_between, shift
from tradeflow.operators.intervals import interval_pairs
from tradeflow.operators.ordered import materialize
from tradeflow.plans.reconcile import ReconcileParts

DEFAULT = ReconcileParams()


class Stretch:
    """Deals and trades of one symbol in time order, linked to their free neighbours.

    Items of one kind and time form one stop, which gives away its best item
    first: the deal with the earliest exit, the trade with the lowest id.
    """

    def __init__(self, times: list[int], trades: list[bool], ranks: list[int]):
        self.time: list[int] = []
        self.trade: list[bool] = []
        self.items: list[list[tuple[int, int]]] = []
        for row in sorted(range(len(times)), key=lambda i: (times[i], trades[i], ranks[i]), reverse=True):
            if not self.time or (self.time[-1], self.trade[-1]) != (times[row], trades[row]):
                self.time.append(times[row])
                self.trade.append(trades[row])
                self.items.append([])
            self.items[-1].append((ranks[row], row))
        for column in (self.time, self.trade, self.items):
            column.reverse()
        self.after = list(range(1, len(self.time) + 1))
        self.before = list(range(-1, len(self.time) - 1))

    def _closeness(self, left: int, right: int) -> tuple:
        """Order of pairs: distance, open time, trade id, deal exit; then the stops themselves."""
        deal, trade = (left, right) if self.trade[right] else (right, left)
        return self.time[right] - self.time[left], self.time[trade], self.items[trade][-1], self.items[deal][-1], left, right

    def pair(self, reach: int, open_start: bool, open_end: bool) -> tuple[list[tuple[int, int]], list[int]]:
        """Pairs (deal, trade) no farther apart than ``reach`` and rows left for later.

        More items may lie beyond an open end, at the time of the outermost
        stop or farther out. A pair is kept only if neither item can have met
        one of them first.
        """
        first, last = 0, len(self.time) - 1
        low = self.time[0] if open_start else -(1 << 62)
        high = self.time[-1] if open_end else 1 << 62
        heap, pairs = [], []

        def meet(left: int, right: int) -> None:
            if first <= left and right <= last and self.trade[left] != self.trade[right] and self.time[right] - self.time[left] <= reach:
                heapq.heappush(heap, self._closeness(left, right))

        for stop in range(len(self.time) - 1):
            meet(stop, stop + 1)
        while heap:
            closest = heapq.heappop(heap)
            gap, left, right = closest[0], closest[4], closest[5]
            if left < first or right > last or self.after[left] != right or not self.items[left] or not self.items[right]:
                continue
            if closest != self._closeness(left, right):
                meet(left, right)  # its best items went to another neighbour
                continue
            unsure_before, unsure_after = self.time[left] - low <= gap, high - self.time[right] <= gap
            if unsure_before or unsure_after:
                # whatever lies on that side may change with the items beyond it
                if unsure_before:
                    first, low = right + 1, self.time[right]
                if unsure_after:
                    last, high = left - 1, self.time[left]
                continue
            deal, trade = (left, right) if self.trade[right] else (right, left)
            pairs.append((self.items[deal].pop()[1], self.items[trade].pop()[1]))
            for stop in (left, right):
                if not self.items[stop]:
                    a, b = self.before[stop], self.after[stop]
                    if a >= 0:
                        self.after[a] = b
                    if b < len(self.time):
                        self.before[b] = a
            a = left if self.items[left] else self.before[left]
            b = right if self.items[right] else self.after[right]
            if a >= 0 and b < len(self.time):
                meet(a, b)
        later = [
            row
            for stop, items in enumerate(self.items)
            for _, row in items
            if not first <= stop <= last or self.time[stop] - low <= reach or high - self.time[stop] <= reach
        ]
        return pairs, later


def _walk(reach: int, open_ends: bool):
    """Pairs up each symbol of a range of rows; only the first and last symbol may go on in other ranges."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [b for b in batches if len(b)]
        if not parts:
            return
        rows = pd.concat(parts, ignore_index=True)
        begins = (rows["symbol"] != rows["symbol"].shift()).to_numpy().nonzero()[0].tolist()
        partner: list = [None] * len(rows)
        later = [False] * len(rows)
        times, trades, ranks, keys = (rows[c].tolist() for c in ("time", "is_trade", "rank", "key"))
        for start, end in zip(begins, [*begins[1:], len(rows)], strict=True):
            stretch = Stretch(times[start:end], trades[start:end], ranks[start:end])
            pairs, rest = stretch.pair(reach, open_ends and start == 0, open_ends and end == len(rows))
            for deal, trade in pairs:
                partner[start + deal], partner[start + trade] = keys[start + trade], keys[start + deal]
            for row in rest:
                later[start + row] = True
        yield rows.assign(partner=pd.array(partner, dtype="Int64"), later=later)

    return run


def closest_pairs(deals: DataFrame, trades: DataFrame, p: ReconcileParams = DEFAULT) -> DataFrame:
    """(deal, trade): keys of the deals and trades that pair up one to one, closest first.

    ``deals`` has a unique ``deal`` number, ``trades`` a unique ``trade``
    number; a deal ends no earlier than it starts. Pairs are ordered by the distance between the trade's open and the
    deal's start, then the earliest open, the lowest id and the earliest exit.
    """
    item = lambda kind, key, time, rank: (
        F.col("symbol"), micros_since_epoch(time).alias("time"), F.lit(kind).alias("is_trade"), F.col(rank).alias("rank"), F.col(key).alias("key"),
    )
    exits = deals.withColumn("_exit", micros_since_epoch("deal_exit"))
    free = exits.select(*item(False, "deal", "deal_start", "_exit")).unionByName(trades.select(*item(True, "trade", "open_msk", "id")))
    free = free.filter(F.col("symbol").isNotNull())
    schema = "symbol string, time long, is_trade boolean, rank long, key long, partner long, later boolean"
    order = ["symbol", "time", "is_trade", "rank", "key"]
    ranges = int(deals.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = []
    while True:
        dealt = free.repartitionByRange(ranges, *order).sortWithinPartitions(*order) if ranges > 1 else free.coalesce(1).sortWithinPartitions(*order)
        walked = materialize(dealt.mapInPandas(_walk(micros(p.tolerance), ranges > 1), schema))
        found.append(walked.filter("partner is not null and not is_trade").select(F.col("key").alias("deal"), F.col("partner").alias("trade")))
        free = walked.filter("later and partner is null").select(*order)
        if ranges == 1 or free.isEmpty():
            break
        ranges = max(1, ranges // 8)
    near = found[0]
    for more in found[1:]:
        near = near.unionByName(more)
    return near.unionByName(_far_pairs(deals.join(near, "deal", "left_anti"), trades.join(near, "trade", "left_anti"), p))


def _far_pairs(deals: DataFrame, trades: DataFrame, p: ReconcileParams) -> DataFrame:
    """Pairs among the items that have no free partner within the tolerance of a deal's start."""
    pairs = interval_pairs(
        trades.select("trade", "id", "open_msk", F.col("symbol").alias("_symbol")),
        deals.select("deal", "symbol", "deal_start", "deal_exit"),
        point_key="_symbol",
        point_time="open_msk",
        interval_key="symbol",
        start=shift("deal_start", p.tolerance),
        end=shift("deal_exit", p.tolerance),
        bin_width=p.bin_width,
    )
    closeness = F.struct(seconds_between("deal_start", "open_msk").alias("gap"), "open_msk", "id", "deal_exit", "deal", "trade")
    left = materialize(pairs.select("deal", "trade", closeness.alias("close")))
    kept = left.select("deal", "trade").limit(0)
    while not left.isEmpty():
        best_trade = left.groupBy("deal").agg(F.min("close").alias("close"))
        best_deal = left.groupBy("trade").agg(F.min("close").alias("close"))
        chosen = materialize(best_trade.select("close").join(best_deal.select("close"), "close").select("close.deal", "close.trade"))
        kept = kept.unionByName(chosen)
        left = materialize(left.join(chosen.select("deal"), "deal", "left_anti").join(chosen.select("trade"), "trade", "left_anti").select("deal", "trade", "close"))
    return kept


def one_to_one_reconciliation(ledger: DataFrame, legs: DataFrame, p: ReconcileParams = DEFAULT) -> DataFrame:
    """Every screener deal and model trade once, side by side where they pair up.

    Gaps are signed seconds from the deal's times to the trade's. The deal's
    close price is the highest and its profit the sum over its legs; the
    trade's exit price and gross profit are the ledger's. The missing side of
    an unpaired row is NULL. Repeated ledger trades count separately.
    """
    parts = ReconcileParts(ledger, legs, p)
    lo, hi = parts.bound_values
    numbered = lambda df, name: materialize(df.withColumn(name, F.monotonically_increasing_id()))
    deals = numbered(parts.deal_times, "deal")
    trades = numbered(parts.clipped_trades.select("symbol", "id", "open_msk", "close_msk"), "trade")
    inside = legs.filter((F.col("close_time") >= ntz_literal(lo)) & (F.col("entry_time") <= ntz_literal(hi)))
    money = inside.groupBy("symbol", F.col("close_time").alias("deal_exit")).agg(
        F.max("close_price").alias("deal_close_price"), F.sum("pnl").alias("deal_pnl")
    )
    results = ledger.select("id", F.col("avg_price_exit").alias("trade_exit_price"), F.col("realized_pnl").alias("trade_realized_pnl"))
    paired = closest_pairs(deals, trades, p)
    left = deals.join(money, ["symbol", "deal_exit"], "left").join(paired, "deal", "left")
    # deals without a trade get keys of their own; NULL keys would all meet in one task
    left = left.withColumn("trade", F.coalesce("trade", -1 - F.col("deal")))
    right = trades.join(results, "id", "left").withColumnRenamed("symbol", "_symbol")
    return left.join(right, "trade", "full").select(
        F.coalesce("symbol", "_symbol").alias("symbol"),
        "deal_start",
        "deal_exit",
        "id",
        "open_msk",
        "close_msk",
        seconds_between("deal_start", "open_msk").alias("start_gap_sec"),
        seconds_between("deal_exit", "close_msk").alias("exit_gap_sec"),
        "deal_close_price",
        "trade_exit_price",
        "deal_pnl",
        "trade_realized_pnl",
    )


def profit_gap_by_day(pairs: DataFrame) -> DataFrame:
    """Per date, why the account earned more or less than the screener.

    ``pairs`` is :func:`one_to_one_reconciliation`; a row belongs to the date
    of the deal's exit, or of the trade's close if it has no deal. The gap is
    split into different results on the same deals, missed deals and extra
    trades; ``cum_gap`` adds it up over the dates. NULL profits count as 0.
    """
    deal, trade = F.col("deal_exit").isNotNull(), F.col("id").isNotNull()
    screener, account = F.coalesce("deal_pnl", F.lit(0.0)), F.coalesce("trade_realized_pnl", F.lit(0.0))
    amount = lambda rows, value: F.coalesce(F.sum(F.when(rows, value)), F.lit(0.0))
    days = pairs.groupBy(F.to_date(F.coalesce("deal_exit", "close_msk")).alias("gap_date")).agg(
        amount(deal, screener).alias("screener_pnl"),
        amount(trade, account).alias("account_pnl"),
        F.count(F.when(deal & trade, 1)).alias("pairs"),
        F.count(F.when(~trade, 1)).alias("missed_deals"),
        F.count(F.when(~deal, 1)).alias("extra_trades"),
        amount(deal & trade, account - screener).alias("pair_gap"),
        amount(~trade, -screener).alias("missed_gap"),
        amount(~deal, account).alias("extra_gap"),
    )
    gap = F.col("account_pnl") - F.col("screener_pnl")
    so_far = Window.orderBy("gap_date").rowsBetween(Window.unboundedPreceding, 0)  # one row a calendar day
    money = lambda c: F.round(c, 6)
    return days.select(
        "gap_date",
        money("screener_pnl").alias("screener_pnl"),
        money("account_pnl").alias("account_pnl"),
        money(gap).alias("gap"),
        "pairs",
        "missed_deals",
        "extra_trades",
        money("pair_gap").alias("pair_gap"),
        money("missed_gap").alias("missed_gap"),
        money("extra_gap").alias("extra_gap"),
        money(F.sum(gap).over(so_far)).alias("cum_gap"),
    )
