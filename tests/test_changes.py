"""The clearest change of profit against comparing all pairs at every split; all trades are made up."""

import datetime as dt
import math
import random
import statistics

from tests.support import assert_same_rows
from tests.test_risk import ledger
from tradeflow.plans.changes import profit_change_by_model

START = dt.datetime(2023, 5, 1)


def test_equals_all_pairs_at_every_split(spark):
    rng = random.Random(8)
    rows = []
    for i in range(260):
        model = rng.choice(["busy"] * 5 + ["flat", None])
        time = rng.choice([None] + [START + dt.timedelta(hours=rng.randint(0, 300))] * 20)
        profit = 1.0 if model == "flat" else rng.choice([None, 0.0, 0.0, -1.0, rng.gauss(0.4 if time and time.day > 8 else 0, 1)])
        rows.append(dict(id=i, model_name=model, category_name=rng.choice(["x"] * 9 + [None, "БАГ"]), close_time=time, net_profit=profit))
    rows += [dict(id=900 + i, model_name=f"only {n}", category_name="x", close_time=START, net_profit=float(i)) for n in (1, 2) for i in range(n)]
    rows[-2:] = [r | {"id": 910 + i} for i, r in enumerate(rows[-2:])]
    expected = []
    kept = [r for r in rows if r["close_time"] and r["net_profit"] is not None and r["category_name"] == "x"]
    for model in {r["model_name"] for r in kept}:
        mine = sorted((r for r in kept if r["model_name"] == model), key=lambda r: (r["close_time"], r["id"]))
        x, n = [r["net_profit"] for r in mine], len(mine)
        if n < 2:
            continue
        values = {t: abs(sum((b > a) - (b < a) for a in x[:t] for b in x[t:])) for t in range(1, n)}
        t = max(values, key=lambda t: (values[t], -t))
        chance = min(1.0, 2 * math.exp(-6 * values[t] ** 2 / (n**3 + n**2)))
        expected.append((model, n, t, mine[t]["id"], mine[t]["close_time"], statistics.median(x[:t]), statistics.median(x[t:]), chance))
    found = profit_change_by_model(ledger(spark, rows))
    assert len(expected) == 4
    assert_same_rows(found.columns, [tuple(r) for r in found.collect()], found.columns, expected)


def test_no_trades(spark):
    assert profit_change_by_model(ledger(spark, [])).collect() == []
