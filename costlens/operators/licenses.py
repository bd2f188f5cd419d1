"""Software asset management: shelfware, overlaps, utilization and renewal savings."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from costlens.functions.common import dec, full_name, rounded
from costlens.sources.tables import Tables

USAGE_COLUMNS = ["license_id", "log_id", "snapshot_date", "seats_active", "seats_purchased",
                 "utilization_pct"]


def _active_licenses(t: Tables) -> DataFrame:
    return t.software_licenses.filter(F.col("is_active") == 1)


def shelfware(t: Tables, *more: str) -> DataFrame:
    """Active licenses with unused purchased seats, and the monthly cost of those seats.

    ``more`` names further license columns to keep.
    """
    lic = _active_licenses(t).filter(F.col("seats_purchased") > F.col("seats_used"))
    unused = F.col("seats_purchased") - F.col("seats_used")
    waste = F.when(
        F.col("license_type") == "Per-Seat",
        unused.cast("decimal(10,0)") * F.col("unit_price_monthly"),
    ).otherwise(F.lit(0))
    return lic.join(t.vendors("vendor_name"), "vendor_id").select(
        "license_id", "vendor_name", "product_name", "annual_cost", "renewal_date",
        unused.alias("unused_seats"), dec(waste).alias("monthly_waste"), *more,
    )


def overlapping_licenses(t: Tables, block: int = 2000) -> DataFrame:
    """Every pair of active licenses in one category bought from different vendors.

    The result is quadratic in a category's size by definition. A category is therefore cut into blocks of
    about ``block`` licenses, and each pair of blocks is a piece of work of its own; every pair of licenses is
    produced exactly once. The pieces are dealt to at least one task for every ``block`` licenses; left to
    itself, Spark goes by the few bytes they take and gives millions of pairs to one task.
    """
    tasks = max(1, math.ceil(t.row_count("software_licenses") / block))
    active = _active_licenses(t).filter(F.col("category").isNotNull())
    blocks = t.small(active.groupBy("category").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks")), "software_licenses")
    lic = active.join(t.vendors("vendor_name"), "vendor_id").join(blocks, "category").select(
        "license_id", "vendor_id", "category", "product_name", "vendor_name", "annual_cost",
        F.pmod(F.xxhash64("license_id"), F.col("blocks")).cast("int").alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    left, right = (lic.select(*[F.col(c).alias(f"{c}_{side}") for c in lic.columns]) for side in "ab")
    left = left.repartition(tasks, "category_a", "own_a", "other_a")
    right = right.repartition(tasks, "category_b", "other_b", "own_b")
    pairs = left.join(
        right,
        (left.category_a == right.category_b) & (left.own_a == right.other_b) & (left.other_a == right.own_b)
        & (left.license_id_a < right.license_id_b) & (left.vendor_id_a != right.vendor_id_b),
    )
    return pairs.select(
        "license_id_a", F.col("product_name_a").alias("product_a"),
        F.col("vendor_name_a").alias("vendor_a"), "annual_cost_a",
        "license_id_b", F.col("product_name_b").alias("product_b"),
        F.col("vendor_name_b").alias("vendor_b"), "annual_cost_b",
        dec(F.col("annual_cost_a") + F.col("annual_cost_b")).alias("combined_cost"),
    )


def latest_usage(t: Tables) -> DataFrame:
    """The newest snapshot per license: latest date (NULL lowest), then highest log id.

    A max over a struct led by the ordering keys; it aggregates map-side,
    so a license with very many snapshots does not pile up in one task.
    Identical repeated rows yield the same struct and need no extra pass.
    """
    ordered = F.struct(
        F.col("snapshot_date"), F.col("log_id"), F.col("seats_active"),
        F.col("seats_purchased"), F.col("utilization_pct"),
    )
    return (
        t.license_usage_log.groupBy("license_id")
        .agg(F.max(ordered).alias("m"))
        .select("license_id", "m.log_id", "m.snapshot_date", "m.seats_active",
                "m.seats_purchased", "m.utilization_pct")
    )


def license_renewal_calendar(t: Tables) -> DataFrame:
    """Per calendar month of renewal date: active licenses up for renewal and what they cost.

    Counts the active licenses renewing that month, sums their annual cost
    (NULLs skipped) and the purchased seats they leave unused (purchased
    minus used, where purchased is larger), so each month shows how much
    capacity could be cut before it renews. Licenses without a renewal
    date are left out.
    """
    unused = F.when(F.col("seats_purchased") > F.col("seats_used"),
                    F.col("seats_purchased") - F.col("seats_used"))
    return (
        _active_licenses(t).filter(F.col("renewal_date").isNotNull())
        .groupBy(F.trunc("renewal_date", "month").alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("license_count"),
            dec(F.sum("annual_cost")).alias("annual_cost"),
            F.coalesce(F.sum(unused), F.lit(0)).cast("bigint").alias("unused_seats"),
        )
    )


def license_cost_per_seat(t: Tables) -> DataFrame:
    """Per active license: annual cost per purchased seat and per seat in use at the latest snapshot.

    Seats in use come from the license's newest usage snapshot (as in
    :func:`latest_usage`); a license without one keeps NULLs. A cost per
    seat is rounded half away from zero to 2 decimals and is NULL when the
    seat count is 0 or missing. The gap between the two figures is what an
    idle seat costs, the number to bring to a renewal.
    """
    latest = latest_usage(t).select(
        "license_id", F.col("snapshot_date").alias("latest_snapshot"), "seats_active"
    )
    lic = _active_licenses(t).select("license_id", "product_name", "annual_cost", "seats_purchased")

    def per(seats: str):
        return F.when(F.col(seats) > 0, rounded(F.try_divide(
            F.col("annual_cost"), F.col(seats).cast("decimal(10,0)"))))

    return lic.join(latest, "license_id", "left").select(
        "license_id", "product_name", "annual_cost", "seats_purchased", "latest_snapshot",
        "seats_active",
        per("seats_purchased").alias("cost_per_purchased_seat"),
        per("seats_active").alias("cost_per_active_seat"),
    )


def seats_to_reclaim(t: Tables, idle_days: int = 30) -> DataFrame:
    """Every held seat of an active license whose holder has left or stopped using it, with person and reason.

    ``leaver``: the employee is no longer active. ``idle``: neither handed out nor used within ``idle_days``
    before the license's latest usage snapshot; without a snapshot no seat is idle.
    """
    lic = t.small(_active_licenses(t).select("license_id", "product_name"), "software_licenses")
    latest = t.small(
        t.license_usage_log.groupBy("license_id").agg(F.max("snapshot_date").alias("latest_snapshot"))
        .join(lic.select("license_id"), "license_id", "left_semi"), "software_licenses")
    people = t.small(
        t.employees.select("employee_id", full_name().alias("employee_name"), "email",
                           (F.col("is_active") == 0).alias("left")), "employees")
    last_sign = F.greatest("assigned_date", "last_active_date")
    idle = F.col("latest_snapshot").isNotNull() & (
        last_sign.isNull() | (F.datediff("latest_snapshot", last_sign) > idle_days))
    held = t.license_assignments.filter(F.col("released_date").isNull())
    return (
        held.join(lic, "license_id").join(latest, "license_id", "left").join(people, "employee_id", "left")
        .withColumn("reason", F.when(F.col("left"), "leaver").when(idle, "idle"))
        .filter(F.col("reason").isNotNull())
        .select("assignment_id", "license_id", "product_name", "employee_id", "employee_name", "email",
                "assigned_date", "last_active_date", "latest_snapshot", "reason")
    )


def license_reharvest_plan(t: Tables, seats: DataFrame) -> DataFrame:
    """Per license, the ``seats`` to reclaim (see :func:`seats_to_reclaim`) and what they cost a month."""
    per_license = seats.groupBy("license_id").agg(
        F.count_if(F.col("reason") == "leaver").alias("leaver_seats"),
        F.count_if(F.col("reason") == "idle").alias("idle_seats"),
        F.count(F.lit(1)).alias("reclaim_seats"),
    )
    lic = t.software_licenses.select("license_id", "product_name", "license_type", "unit_price_monthly")
    saving = F.when(F.col("license_type") == "Per-Seat",
                    F.col("reclaim_seats").cast("decimal(18,0)") * F.col("unit_price_monthly")).otherwise(F.lit(0))
    return per_license.join(t.small(lic, "software_licenses"), "license_id").select(
        "license_id", "product_name", "leaver_seats", "idle_seats", "reclaim_seats",
        dec(saving).alias("monthly_saving"))


def _underutilized(t: Tables, below: float) -> DataFrame:
    latest = latest_usage(t).filter(F.col("utilization_pct") < F.lit(below))
    lic = _active_licenses(t).select("license_id", "vendor_id", "product_name", "renewal_date",
                                     "annual_cost")
    return (
        latest.join(t.small(lic, "software_licenses"), "license_id")
        .join(t.vendors("vendor_name"), "vendor_id")
        .select("license_id", "vendor_name", "product_name", "snapshot_date", "seats_active",
                "seats_purchased", "utilization_pct", "renewal_date", "annual_cost")
    )


def underutilized_licenses(t: Tables, below: float = 50) -> DataFrame:
    """Active licenses whose latest stored utilization is below ``below``.

    The newest snapshot is chosen first and the threshold applied second, so
    an older low reading never qualifies a license that has since recovered.
    """
    return _underutilized(t, below).select(
        "license_id", "vendor_name", "product_name", "snapshot_date", "seats_active",
        "seats_purchased", "utilization_pct",
    )


def _saving(cost: str, pct: str):
    """``cost × (1 − pct / 100)``, exact in decimal."""
    return F.col(cost) * (F.lit(100).cast("decimal(3,0)") - F.col(pct)) / F.lit(100).cast(
        "decimal(3,0)")


def renewal_radar(t: Tables, below: float = 50) -> DataFrame:
    """The underutilized licenses with renewal date, cost and the saving at used capacity."""
    return _underutilized(t, below).select(
        "license_id", "vendor_name", "product_name", "utilization_pct", "renewal_date",
        "annual_cost", rounded(_saving("annual_cost", "utilization_pct")).alias("potential_saving"),
    )


def peak_based_savings(t: Tables, below: float = 50, by: tuple[str, ...] = ()) -> DataFrame:
    """License savings measured against each license's highest recorded utilization.

    A license without any utilization snapshot counts as unused (u = 0), so
    its full cost counts; that part is also reported on its own. ``by``
    names license columns (for example ``cost_center_id`` or ``category``)
    to slice the measure as a dashboard filter would: one row per value
    combination that has a qualifying license; with no columns, one row.
    """
    peak = t.license_usage_log.groupBy("license_id").agg(F.max("utilization_pct").alias("peak"))
    lic = _active_licenses(t).select("license_id", "annual_cost", *by).join(peak, "license_id", "left")
    u = F.coalesce(F.col("peak"), F.lit(0).cast("decimal(6,2)"))
    q = lic.withColumn("u", u).filter(F.col("u") < F.lit(below)).withColumn(
        "saving", _saving("annual_cost", "u")
    )
    none = F.col("peak").isNull()
    return q.groupBy(*by).agg(
        F.count(F.lit(1)).alias("qualifying_licenses"),
        rounded(F.coalesce(F.sum("saving"), F.lit(0))).alias("total_saving"),
        F.count_if(none).alias("no_snapshot_licenses"),
        rounded(F.coalesce(F.sum(F.when(none, F.col("saving"))), F.lit(0))).alias(
            "no_snapshot_saving"),
    )


def utilization_by_product(t: Tables) -> DataFrame:
    """Used versus purchased seats per product over active licenses (may exceed 1)."""
    g = _active_licenses(t).groupBy("product_name").agg(
        F.count(F.lit(1)).alias("license_count"),
        F.sum("seats_purchased").alias("seats_purchased"),
        F.sum("seats_used").alias("seats_used"),
    )
    return g.withColumn(
        "utilization_ratio",
        F.when(F.col("seats_purchased") != 0,
               F.col("seats_used").cast("double") / F.col("seats_purchased").cast("double")),
    )


def licenses_by_category(t: Tables) -> DataFrame:
    """Active license count and annual cost per software category, as stored."""
    return _active_licenses(t).groupBy("category").agg(
        F.count(F.lit(1)).alias("license_count"),
        dec(F.sum("annual_cost")).alias("annual_cost_total"),
    )


def license_usage_history(t: Tables) -> DataFrame:
    """Change in active seats from each snapshot to the license's previous one.

    One snapshot per (license, date) is kept (the highest log id) with a
    map-side aggregate. The previous snapshot is then found inside
    (license, year) groups, which hold at most 366 rows, and across years
    from each group's last snapshot, so no license ever needs one task.
    """
    per_day = (
        t.license_usage_log.filter(F.col("snapshot_date").isNotNull())
        .groupBy("license_id", "snapshot_date")
        .agg(F.max(F.struct("log_id", "seats_active")).alias("m"))
        .select("license_id", "snapshot_date", F.col("m.seats_active").alias("seats_active"),
                F.year("snapshot_date").alias("yr"))
    )
    in_year = Window.partitionBy("license_id", "yr").orderBy("snapshot_date")
    with_prev = per_day.withColumn("prev_in_year", F.lag("seats_active").over(in_year)).withColumn(
        "first_in_year", F.row_number().over(in_year) == 1
    )
    year_last = per_day.groupBy("license_id", "yr").agg(
        F.max(F.struct("snapshot_date", "seats_active")).alias("last")
    )
    by_license = Window.partitionBy("license_id").orderBy("yr")
    carry = year_last.select(
        "license_id", "yr",
        F.lag(F.col("last.seats_active")).over(by_license).alias("prev_year_last"),
    )
    out = with_prev.join(carry, ["license_id", "yr"], "left")
    prev = F.when(F.col("first_in_year"), F.col("prev_year_last")).otherwise(F.col("prev_in_year"))
    return out.select(
        "license_id", "snapshot_date", "seats_active", prev.alias("previous_seats_active"),
        (F.col("seats_active") - prev).alias("seats_change"),
    )
