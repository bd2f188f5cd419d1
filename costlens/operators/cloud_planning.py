"""Planning cloud spend: the cheapest monthly commitment, and months in which spend changed its level."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.common import DEFAULT_AS_OF, as_date, dec, month_start, rounded
from costlens.operators.cloud import CLOUD
from costlens.operators.currency import with_pln
from costlens.sources.tables import Tables

#: Months that a new level must last.
LEAST_MONTHS = 3


def _monthly_cloud_pln(t: Tables, key: str, first: dt.date | None, last: dt.date) -> DataFrame:
    """``key``, ``month`` and the month's cloud spend in PLN, for invoices dated from ``first`` to ``last``."""
    kept = (F.col("category") == CLOUD) & F.col(key).isNotNull() & (F.col("invoice_date") <= F.lit(last))
    if first:
        kept &= F.col("invoice_date") >= F.lit(first)
    inv = with_pln(t, t.invoices_once(key, "invoice_date", "currency", "amount_gross", where=kept))
    return inv.filter("gross_pln is not null").groupBy(key, month_start("invoice_date").alias("month")).agg(
        dec(F.sum("gross_pln")).alias("spend"))


def _next_month(day: dt.date) -> dt.date:
    return (day.replace(day=1) + dt.timedelta(days=31)).replace(day=1)


def cloud_commitment_sizing(t: Tables, as_of: dt.date = DEFAULT_AS_OF, discount: float = 0.3) -> DataFrame:
    """The monthly commitment per cloud vendor that would have cost least over the last 12 months.

    Committed spend costs ``1 - discount`` of its amount, used or not; use above it costs the full price. One more
    PLN committed pays off while more than ``12 * (1 - discount)`` months used more, so the best
    commitment is the use of one of the months, or nothing.
    """
    as_of, price = as_date(as_of), 1 - Decimal(str(discount))
    following = _next_month(as_of)
    use = _monthly_cloud_pln(t, "vendor_id", following.replace(year=following.year - 1), following - dt.timedelta(days=1)).filter("spend > 0")
    months = use.groupBy("vendor_id").agg(F.sort_array(F.collect_list("spend"), asc=False).alias("used"), dec(F.sum("spend")).alias("on_demand_cost"))
    above = int(12 * price)  # months that may use more than the commitment
    best = months.withColumn("commitment_pln", dec(F.coalesce(F.get("used", F.lit(above)), F.lit(0))))
    over = F.aggregate("used", F.lit(0).cast("decimal(38,2)"), lambda a, u: dec(a + F.greatest(u - F.col("commitment_pln"), F.lit(0))))
    cost = F.col("commitment_pln").cast("decimal(28,2)") * F.lit(12 * price) + over.cast("decimal(28,2)")
    return best.select("vendor_id", "commitment_pln", "on_demand_cost", rounded(cost).alias("best_cost"))


def level_shifts(spend: np.ndarray, least: int = LEAST_MONTHS) -> list[tuple[int, float, float]]:
    """Where the monthly series ``spend`` moved to another level: first month after, mean before, mean after.

    The series is cut into segments of at least ``least`` months. The best cuts have the lowest squared deviations
    from the segments' means plus a price per cut, which grows with the series' month-to-month noise. Of
    equally good cuts the fewest are taken, then the earliest. They are found exactly, from
    the end of the series backwards, with the deviations of each segment read from running sums.
    """
    n = len(spend)
    if n < 2 * least or (spend == spend[0]).all():
        return []
    price = 3 * np.mean(np.diff(spend) ** 2) / 2 * np.log(n)
    x = spend - spend.mean()
    total, squares = np.r_[0, np.cumsum(x)], np.r_[0, np.cumsum(x * x)]
    equal = 1e-9 * squares[-1]
    best = [(np.inf, 0, n)] * n + [(0.0, 0, n)]  # from each month on: cost, cuts, end of the first segment
    for i in range(n - least, -1, -1):
        for end in (*range(i + least, n - least + 1), n):
            cost = squares[end] - squares[i] - (total[end] - total[i]) ** 2 / (end - i) + best[end][0] + price * (end < n)
            cuts = best[end][1] + (end < n)
            if cost < best[i][0] - equal or cost <= best[i][0] + equal and cuts < best[i][1]:
                best[i] = (cost, cuts, end)
    ends = [best[0][2]]
    while ends[-1] < n:
        ends.append(best[ends[-1]][2])
    means = [spend[a:b].mean() for a, b in zip([0, *ends], ends)]
    return [(end, float(a), float(b)) for end, a, b in zip(ends, means, means[1:])]


def _shifts(series: pd.Series) -> pd.Series:
    names = ("at", "level_before", "level_after")
    return series.map(lambda spend: [dict(zip(names, shift)) for shift in level_shifts(np.asarray(spend, dtype=float))])


def cloud_cost_shifts(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Months in which a cost center's cloud spend moved to a new level and stayed there.

    Invoices are summed per month first, so a series holds one number for each month, 0 where nothing was billed.
    """
    monthly = _monthly_cloud_pln(t, "cost_center_id", None, as_date(as_of))
    series = monthly.groupBy("cost_center_id").agg(
        F.min("month").alias("first"), F.max("month").alias("last"),
        F.map_from_entries(F.collect_list(F.struct("month", F.col("spend").cast("double")))).alias("spend"))
    months = F.sequence("first", "last", F.expr("interval 1 month"))
    dense = F.transform(months, lambda m: F.coalesce(F.try_element_at("spend", m), F.lit(0.0)))
    shifts = F.pandas_udf(_shifts, "array<struct<at: int, level_before: double, level_after: double>>")
    found = series.select("cost_center_id", "first", shifts(dense).alias("shifts")).select("cost_center_id", "first", F.inline("shifts"))
    return found.select("cost_center_id", F.add_months("first", F.col("at")).alias("month"), "level_before", "level_after")
