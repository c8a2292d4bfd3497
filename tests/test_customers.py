"""Customer histories against plain re-computations over whole small tables."""

import calendar
import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from tablecraft.operators import dealing
from tablecraft.plans._io import load
from tablecraft.schemas import DINER_SALES, MEMBERS, MENU


@pytest.fixture(scope="module", params=["small", "odd"])
def log(request, spark, root_small, root_odd):
    root = {"small": root_small, "odd": root_odd}[request.param]
    subs, plans = load(spark, root, "subscriptions", "plans")
    held = defaultdict(dict)
    for c, p, d in subs.collect():
        held[c][d] = max(p, held[c].get(d, p))
    periods = []
    for c, days in held.items():
        changes = [(d, days[d]) for i, d in enumerate(sorted(days)) if i == 0 or days[d] != days[sorted(days)[i - 1]]]
        for (d, p), after in zip(changes, [*changes[1:], None]):
            periods.append((c, p, d, after and after[0] - dt.timedelta(1)))
    return subs, plans, periods


@pytest.fixture(scope="module")
def diner(spark):
    day = lambda d: dt.date(2021, 5, d)
    sales = [("Ab1", day(1), 1), ("ab1 ", day(1), 2), ("ÁB1", day(2), 1), ("ÁB1", day(2), 2), ("ÁB1", day(2), 2), ("X", day(3), 9), ("X", day(4), 3), ("X", day(4), 1)]
    menu = [(1, "Lentil soup", 7), (2, "Flatbread", 4), (3, "Baked trout", None)]
    return spark.createDataFrame(sales, DINER_SALES), spark.createDataFrame(menu, MENU), spark.createDataFrame([("ab1", day(2)), ("new", day(1))], MEMBERS)


def test_frequent_customers_are_found(spark):
    rows = spark.createDataFrame([("walk in" if i % 5 == 0 else None if i % 5 == 1 else f"c{i}",) for i in range(1000)], "customer_id string")
    found = [r.customer_id for r in dealing.frequent(rows, "customer_id", 2).collect()]
    assert "walk in" in found and None not in found and len(found) <= 20
