"""Results stay exact when one key holds a third of all rows (checked against plain Python)."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, timedelta

from pyspark.sql import functions as F

from saleshouse.operators.dedup import latest_per_key
from saleshouse.plans import analyses, reports


def skewed_fact(spark, n=30000, seed=5):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        hot = i % 3 == 0
        cust = 1 if hot else rnd.randint(2, 400)
        prod = 7 if rnd.random() < 0.4 else rnd.randint(1, 60)
        d = None if rnd.random() < 0.05 else date(2011, 1, 1) + timedelta(days=rnd.randint(0, 1600))
        out.append((f"SO{i // 3 if hot else i}", prod, None if rnd.random() < 0.02 else cust, d,
                    rnd.randint(1, 50), rnd.randint(1, 3), rnd.choice([None, rnd.randint(1, 500)])))
    schema = ("sales_order_number string, product_key long, customer_key long, sales_order_date date, "
              "price int, quantity int, total_sales int")
    return out, spark.createDataFrame(out, schema).repartition(6)


def test_customer_aggregates_with_a_hot_customer(spark):
    data, fact = skewed_fact(spark)
    expect = defaultdict(lambda: {"orders": set(), "sales": None, "products": set()})
    for o, p, c, d, _, _, s in data:
        if d is None:
            continue
        e = expect[c]
        if o is not None:
            e["orders"].add(o)
        e["products"].add(p)
        if s is not None:
            e["sales"] = (e["sales"] or 0) + s
    got = {r["customer_key"]: r for r in reports.customer_aggregates(fact).collect()}
    assert set(got) == set(expect)
    for c, e in expect.items():
        assert got[c]["total_orders"] == len(e["orders"])
        assert got[c]["all_time_sales"] == e["sales"]
        assert got[c]["total_products"] == len(e["products"])


def test_newest_row_of_a_hot_key(spark):
    rows = [(1 if i % 3 else i, i % 997, f"v{i}") for i in range(9000)]
    df = spark.createDataFrame(rows, "k long, ts long, v string").repartition(5)
    got = {r["k"]: (r["ts"], r["v"]) for r in latest_per_key(df, "k", [F.col("ts").desc(), F.col("v").asc()]).collect()}
    by_key = defaultdict(list)
    for k, ts, v in rows:
        by_key[k].append((ts, v))
    best = {k: min(vals, key=lambda t: (-t[0], t[1])) for k, vals in by_key.items()}
    assert got == best


def test_yearly_active_customers_with_a_hot_customer(spark):
    data, fact = skewed_fact(spark)
    first = {}
    for _, _, c, d, _, _, _ in data:
        if c is not None and d is not None:
            first[c] = min(first.get(c, d), d)
    active = defaultdict(set)
    for _, _, c, d, _, _, _ in data:
        if c is not None and d is not None:
            active[d.year].add(c)
    got = {r["year"]: r for r in analyses.yearly_active_customers(fact).collect()}
    for y, cs in active.items():
        assert got[y]["active_customers"] == len(cs)
        assert got[y]["new_customers"] == sum(1 for c in cs if first[c].year == y)
