"""Statistical views of spend: sketches, quantiles, outliers, trends and payment-delay prediction."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from costlens.functions.common import month_start
from costlens.functions.common import as_date
from costlens.functions.joins import join_per_key, maybe_broadcast
from costlens.plans.workspace import new_run_dir, shared_root
from costlens.sources.tables import Tables


def approx_distinct_vendors_by_month(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct invoicing vendors per calendar month (HyperLogLog++, ``rsd`` error).

    The sketch merges map-side, so neither repeated rows nor a dominant
    vendor concentrate work; no deduplication pass is needed.
    """
    inv = t.invoices.filter(F.col("invoice_date").isNotNull() & F.col("vendor_id").isNotNull())
    return inv.groupBy(month_start("invoice_date").alias("month_start")).agg(
        F.approx_count_distinct("vendor_id", rsd).cast("double").alias("approx_vendors")
    )


def spend_quantiles_by_category(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of invoice gross per category, with exact counts.

    Each returned quantile is one of the group's values with rank error at
    most ``1 / accuracy`` of the group size.
    """
    inv = t.invoices_once("category", "amount_gross", where=F.col("amount_gross").isNotNull())
    q = F.percentile_approx("amount_gross", [0.5, 0.9, 0.99], accuracy)
    return inv.groupBy("category").agg(F.count(F.lit(1)).alias("invoice_count"), q.alias("q")).select(
        "category", "invoice_count",
        F.col("q")[0].cast("decimal(12,2)").alias("p50"),
        F.col("q")[1].cast("decimal(12,2)").alias("p90"),
        F.col("q")[2].cast("decimal(12,2)").alias("p99"),
    )


def _in_bracket(value: str) -> Column:
    v = F.col(value)
    return (F.col("lo").isNull() | (v >= F.col("lo"))) & (F.col("hi").isNull() | (v <= F.col("hi")))


def _settle(values: DataFrame, proposal: DataFrame, key: str, value: str, keys: int) -> DataFrame:
    """Count the proposed bracket exactly inside the current one; keep it only if it holds both middle ranks."""
    plan_cols = ["n", "k1", "k2", "lo", "hi", "below", "inside", "new_lo", "new_hi"]
    v = F.col(value)
    counts = (
        join_per_key(values, proposal, key, ["_deal"], keys).filter(_in_bracket(value))
        .groupBy(key).agg(
            *[F.first(c).alias(c) for c in plan_cols],
            F.count_if(v < F.col("new_lo")).alias("add_below"),
            F.count_if(v.between(F.col("new_lo"), F.col("new_hi"))).alias("new_inside"),
        )
    )
    below = F.col("below") + F.col("add_below")
    holds = (
        F.col("new_lo").isNotNull() & F.col("new_hi").isNotNull()
        & (below < F.col("k1")) & (below + F.col("new_inside") >= F.col("k2"))
    )
    return counts.select(
        key, "n", "k1", "k2",
        F.when(holds, F.col("new_lo")).otherwise(F.col("lo")).alias("lo"),
        F.when(holds, F.col("new_hi")).otherwise(F.col("hi")).alias("hi"),
        F.when(holds, below).otherwise(F.col("below")).alias("below"),
        F.when(holds, F.col("new_inside")).otherwise(F.col("inside")).alias("inside"),
    )


def _propose(values: DataFrame, plan: DataFrame, key: str, value: str, accuracy: int,
             grid: int, margin: float, keys: int) -> DataFrame:
    """A narrower bracket per key from a quantile grid over the values inside the current one."""
    fractions = [i / grid for i in range(grid + 1)]
    inside = join_per_key(values, plan, key, ["_deal"], keys).filter(_in_bracket(value))
    sketched = inside.groupBy(key).agg(
        *[F.first(c).alias(c) for c in ("n", "k1", "k2", "lo", "hi", "below", "inside")],
        F.percentile_approx(value, fractions, accuracy).alias("g"),
    )
    # Middle ranks as fractions of the bracket, widened by the sketch's rank error.
    r1 = (F.col("k1") - F.col("below") - 1) / F.col("inside") - F.lit(margin)
    r2 = (F.col("k2") - F.col("below")) / F.col("inside") + F.lit(margin)
    i_lo = F.greatest(F.lit(0), F.floor(r1 * grid)).cast("int")
    i_hi = F.least(F.lit(grid), F.ceil(r2 * grid)).cast("int")
    return sketched.select(
        key, "n", "k1", "k2", "lo", "hi", "below", "inside",
        F.element_at("g", i_lo + 1).alias("new_lo"),
        F.element_at("g", i_hi + 1).alias("new_hi"),
    )


def median_brackets(values: DataFrame, key: str, value: str, accuracy: int = 10000,
                    levels: int = 2, grid: int = 1000) -> tuple[DataFrame, DataFrame, int]:
    """Per ``key``, a value range that provably holds the middle ranks, narrowed by sketches.

    Each key keeps a bracket ``[lo, hi]`` of values that provably holds
    both middle ranks, with the exact count of values below it. A
    mergeable quantile sketch proposes a narrower bracket ``levels`` times
    (first around the middle of the whole group, then from a ``grid`` of
    quantiles inside the current bracket); exact counts accept a proposal
    only if it still holds both middle ranks, so the sketch's error can
    cost time but never correctness. Only the values left in the final
    bracket are ranked, as (value, multiplicity) pairs: with the defaults,
    for a key with a third of 10^12 rows that is about 3 × 10^5 rows
    rather than the group.

    The values, read once per level, are written once to the shared
    checkpoint folder first, so whatever produced them (a deduplication,
    say) runs once and a lost executor does not send it back. The first
    plan is written too, and its row count, one per key, bounds every
    later plan, which has the same keys: within the broadcast limit all
    plans are broadcast, so the values are filtered where they lie and a
    key holding most rows is never gathered by a join. NULL values are
    ignored.

    Returns ``(plan, values, keys)``: the plan has ``key, n, k1, k2, lo,
    hi, below, inside`` (the middle ranks ``k1 <= k2``, the bracket with
    NULL bounds open, and the counts below and inside it); ``values`` is
    the written copy of the input, and ``keys`` the number of keys.
    """
    margin = 2.0 / accuracy
    vtype = values.schema[value].dataType
    stored = new_run_dir(values.sparkSession, "median-values")
    # Stored with the rows, so that equal values of one key can be spread over tasks as well.
    deal = F.floor(F.rand(17) * 1024).cast("int").alias("_deal")
    values.filter(F.col(value).isNotNull()).select(key, value, deal).write.parquet(stored)
    values = values.sparkSession.read.parquet(stored)
    first = values.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], accuracy).alias("q"),
    ).select(
        key, "n",
        F.floor((F.col("n") + 1) / 2).alias("k1"), (F.floor(F.col("n") / 2) + 1).alias("k2"),
        F.lit(None).cast(vtype).alias("lo"), F.lit(None).cast(vtype).alias("hi"),
        F.lit(0).cast("long").alias("below"), F.col("n").alias("inside"),
        F.col("q")[0].alias("new_lo"), F.col("q")[1].alias("new_hi"),
    ).checkpoint(eager=True)
    keys = first.count()

    plan = _settle(values, first, key, value, keys)
    for _ in range(max(0, levels - 1)):
        proposal = _propose(values, plan, key, value, accuracy, grid, margin, keys)
        plan = _settle(values, proposal, key, value, keys)
    return maybe_broadcast(plan, keys), values, keys


def exact_median(values: DataFrame, key: str, value: str, accuracy: int = 10000,
                 levels: int = 2, grid: int = 1000) -> DataFrame:
    """Exact median of ``value`` per ``key`` (mean of the two middle values for an even count).

    See :func:`median_brackets`: only the values inside each key's final
    bracket are ranked exactly, as (value, multiplicity) pairs, with the
    count below the bracket as the starting rank. Returns ``key, n,
    median`` (median as double), one row per key, marked for broadcast
    when the number of keys is within the broadcast limit.
    """
    plan, values, keys = median_brackets(values, key, value, accuracy, levels, grid)
    in_range = join_per_key(values, plan, key, ["_deal"], keys).filter(_in_bracket(value))
    per_value = in_range.groupBy(key, value).agg(
        F.count(F.lit(1)).alias("m"), F.first("below").alias("below"),
        F.first("k1").alias("k1"), F.first("k2").alias("k2"), F.first("n").alias("n"),
    )
    w = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = per_value.withColumn("cum", F.col("below") + F.sum("m").over(w))
    picked = ranked.groupBy(key).agg(
        F.first("n").alias("n"),
        F.min(F.when(F.col("cum") >= F.col("k1"), F.col(value))).alias("m1"),
        F.min(F.when(F.col("cum") >= F.col("k2"), F.col(value))).alias("m2"),
    )
    return maybe_broadcast(picked.select(
        key, "n", ((F.col("m1").cast("double") + F.col("m2").cast("double")) / 2).alias("median")
    ), keys)


def invoice_amount_outliers(t: Tables, factor: float = 10, min_invoices: int = 5) -> DataFrame:
    """Invoices above ``factor`` times their vendor's median amount, for audit."""
    usable = F.col("vendor_id").isNotNull() & F.col("amount_gross").isNotNull()
    values = t.invoices_once("vendor_id", "amount_gross", where=usable).select("vendor_id", "amount_gross")
    medians = exact_median(values, "vendor_id", "amount_gross")
    medians = medians.filter((F.col("n") >= min_invoices) & (F.col("median") > 0)).select(
        "vendor_id", F.col("median").alias("vendor_median")
    ).checkpoint(eager=True)
    vendors = medians.count()
    amount = F.col("amount_gross").cast("double")

    def far_above(inv: DataFrame) -> DataFrame:
        return join_per_key(inv, medians, "vendor_id", ["invoice_id"], vendors).filter(amount > F.lit(float(factor)) * F.col("vendor_median"))

    outliers = t.invoices_once("vendor_id", "amount_gross", where=usable, narrow=far_above)
    return join_per_key(outliers, medians, "vendor_id", ["invoice_id"], vendors).select(
        "invoice_id", "vendor_id", "amount_gross", "vendor_median", (amount / F.col("vendor_median")).alias("ratio"))


PAID_VARIANTS = ("PAID",)
CLOSED_VARIANTS = ("PAID", "CANCELLED")

# Attributes whose delay effects the model learns, in fitting order.
DELAY_FACTORS = ("terms_days", "vendor_id", "cost_center_id", "category")


def _status_key():
    return F.upper(F.trim(F.col("status")))


def _with_terms(df: DataFrame) -> DataFrame:
    return df.withColumn("terms_days", F.datediff("due_date", "invoice_date"))


def paid_history(t: Tables) -> DataFrame:
    """Paid invoices with their signed delay (paid − due, days) as the learning target."""
    inv = t.invoices_once(
        "vendor_id", "cost_center_id", "category", "amount_gross", "invoice_date", "due_date",
        "paid_date", "status",
    )
    return _with_terms(inv.filter(
        _status_key().isin(*PAID_VARIANTS) & F.col("paid_date").isNotNull()
        & F.col("due_date").isNotNull()
    )).withColumn("delay", F.datediff("paid_date", "due_date").cast("double"))


class DelayProfile:
    """An additive model of payment delay: overall mean plus shrunk effects per attribute.

    Effects are fitted one attribute at a time on the residual left by the
    previous ones, and each is pulled toward zero with the weight of
    ``strength`` invoices, so groups with few invoices barely move the
    prediction. Every step is a grouped aggregate and a join. Each effect
    table (one row per attribute value) is written to the shared
    checkpoint folder and counted; within the broadcast limit it is
    broadcast, and above it a vendor's invoices are spread over parts, so
    a dominant vendor never lands in one task.
    """

    def __init__(self, mean: float, effects: dict[str, tuple[DataFrame, int]]):
        self.mean = mean
        self.effects = effects

    @classmethod
    def fit(cls, history: DataFrame, strength: float = 50.0,
            factors: tuple[str, ...] = DELAY_FACTORS) -> "DelayProfile":
        shared_root(history.sparkSession)
        history = history.select("delay", *factors).checkpoint(eager=True)
        mean = history.agg(F.avg("delay")).first()[0] or 0.0
        resid = history.withColumn("_r", F.col("delay") - F.lit(mean))
        effects = {}
        for factor in factors:
            effect = resid.groupBy(factor).agg(
                (F.sum("_r") / (F.count(F.lit(1)) + F.lit(strength))).alias(f"_e_{factor}")
            ).filter(F.col(factor).isNotNull()).checkpoint(eager=True)
            effects[factor] = effect, effect.count()
            resid = join_per_key(resid, effect, factor, resid.columns, effects[factor][1], how="left").withColumn(
                "_r", F.col("_r") - F.coalesce(F.col(f"_e_{factor}"), F.lit(0.0))
            ).drop(f"_e_{factor}")
        return cls(mean, effects)

    def predict(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        out = df
        total = F.lit(self.mean)
        for factor, (effect, values) in self.effects.items():
            out = join_per_key(out, effect, factor, df.columns, values, how="left")
            total = total + F.coalesce(F.col(f"_e_{factor}"), F.lit(0.0))
        return out.withColumn(output, total).drop(*[f"_e_{f}" for f in self.effects])


def _tail_means(residuals: DataFrame, column: str) -> tuple[int, list[float]]:
    """The lowest whole day of ``column``, and from each day on the mean of all values from there up.

    The values are day differences, so there are no more of them than days in the history.
    """
    day = F.floor(column).cast("int").alias("day")
    rows = residuals.groupBy(day).agg(F.count(F.lit(1)).alias("n"), F.sum(column).alias("s")).collect()
    found = {r["day"]: (r["n"], r["s"]) for r in rows if r["day"] is not None}
    means, n, total = [], 0, 0.0
    for day in range(max(found, default=0), min(found, default=0) - 1, -1):
        more, s = found.get(day, (0, 0.0))
        n, total = n + more, total + s
        means.append(total / n if n else 0.0)
    return min(found, default=0), means[::-1]


def payment_delay_prediction(t: Tables, strength: float = 50.0,
                             as_of: dt.date | str | None = None) -> DataFrame:
    """Predicted days late for each invoice open on ``as_of``, given that it is still unpaid then.

    Open: not paid (no paid date, status not paid in any spelling) and not
    cancelled. The delay profile is learned from payments up to ``as_of`` (see
    :class:`DelayProfile`). An invoice that is overdue already can only be paid
    later still, so its prediction adds the mean of those deviations from the profile that
    would put the payment on ``as_of`` or later; if no payment was ever that late, the payment is
    expected on ``as_of``. The result gives the predicted delay in days (negative: paid
    early) and the implied payment date, which is never before ``as_of``.
    """
    as_of = as_date(as_of)
    history = paid_history(t).filter(F.col("paid_date") <= F.lit(as_of))
    model = DelayProfile.fit(history, strength)
    deviations = model.predict(history, "_p").select((F.col("delay") - F.col("_p")).alias("_r"))
    lowest, means = _tail_means(deviations, "_r")
    open_inv = _with_terms(t.invoices_once(
        "vendor_id", "cost_center_id", "category", "invoice_date", "due_date", "paid_date", "status",
    ).filter(F.col("paid_date").isNull() & ~F.coalesce(_status_key().isin(*CLOSED_VARIANTS), F.lit(False))))
    late = F.datediff(F.lit(as_of), F.col("due_date"))
    place = F.greatest(F.ceil(late - F.col("_p")).cast("int") - F.lit(lowest), F.lit(0))
    more = F.get(F.lit(means), F.when(late.isNotNull(), place))
    delay = F.when(late.isNull(), F.col("_p")).otherwise(
        F.greatest(late.cast("double"), F.coalesce(F.col("_p") + more, late.cast("double"))))
    return model.predict(open_inv, "_p").withColumn("predicted_delay_days", delay).select(
        "invoice_id", "vendor_id", "cost_center_id", "status", "due_date", "predicted_delay_days",
        F.date_add(F.col("due_date"), F.round("predicted_delay_days").cast("int")).alias(
            "predicted_paid_date"),
    )
