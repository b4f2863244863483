"""A/B comparison: arm sizes, per-order experiment facts, per-arm metrics and
the treatment-versus-control lift.

Orders are joined to assignments on user id. Assignments grow with the user
base, so the join is left to Spark: a sort-merge join whose skewed
partitions (a very active user) adaptive execution splits, or a broadcast
when the measured assignment side is small.

The lift is computed from the arms' integer counts and rounded means, so
every difference and percentage is an exact rational rounded once.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions import elapsed_hundredths, hundredths_to_minutes, money_cents, rounded_ratio, to_double
from orderlens.operators.asof import newest_before


def ab_group_sizes(assignments: DataFrame) -> DataFrame:
    """Distinct users per arm (exact text, null its own arm) and each arm's
    share of the summed arm sizes (2 places)."""
    sizes = assignments.groupBy("ab_group").agg(F.count_distinct("user_id").alias("ab_users"))
    # Window over the per-arm aggregate: one row per arm.
    total = F.sum("ab_users").over(Window.partitionBy())
    return sizes.select("ab_group", "ab_users", rounded_ratio("ab_users", total, 2).alias("ab_share"))


def _order_gmv() -> Column:
    return F.col("total_amount") + F.col("delivery_fee") - F.col("promo_discount")


def _delivery_minutes() -> Column:
    return F.when(
        F.col("status") == "delivered", hundredths_to_minutes(elapsed_hundredths("created_ts", "delivered_ts"))
    )


def ab_order_facts(orders: DataFrame, assignments: DataFrame) -> DataFrame:
    """One row per pairing of an order row with an assignment row of its user.

    Unassigned and null users drop out; a user listed twice repeats its
    orders, which is why ``duplicate_keys`` audits assignments first.
    Fee-inclusive GMV (``order_gmv``) includes canceled orders.
    """
    promo = F.col("promo_discount")
    joined = orders.join(assignments.select("user_id", "ab_group"), on="user_id", how="inner")
    return joined.select(
        "order_id",
        "user_id",
        "ab_group",
        "created_ts",
        hundredths_to_minutes(elapsed_hundredths("created_ts", "assigned_ts")).alias("assign_minutes"),
        "assigned_ts",
        _delivery_minutes().alias("delivery_minutes"),
        "delivered_ts",
        "canceled_ts",
        "total_amount",
        "delivery_fee",
        "promo_discount",
        F.when(promo > 0, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("is_promo"),
        _order_gmv().alias("order_gmv"),
        "status",
    )


def _hundredths(minutes_col: str):
    """Rounded minutes (a double with two places) back to whole hundredths."""
    return F.round(F.col(minutes_col) * 100).cast("long")


def ab_group_metrics(facts: DataFrame) -> DataFrame:
    """Twelve metrics per arm over all of the arm's order rows."""
    status = F.col("status")
    agg = facts.groupBy("ab_group").agg(
        F.count_distinct("user_id").alias("users_with_orders"),
        F.count(F.lit(1)).alias("created_orders"),
        F.count_if(status == "delivered").alias("orders_delivered"),
        F.count_if(status == "canceled").alias("orders_canceled"),
        F.sum("order_gmv").alias("_gmv"),
        F.count("order_gmv").alias("_gmv_rows"),
        F.count_if(F.col("is_promo") == 1).alias("orders_with_promo"),
        F.sum(_hundredths("assign_minutes")).alias("_assign_sum"),
        F.count("assign_minutes").alias("_assign_rows"),
        F.sum(_hundredths("delivery_minutes")).alias("_delivery_sum"),
        F.count("delivery_minutes").alias("_delivery_rows"),
    )
    created = F.col("created_orders")
    return agg.select(
        "ab_group",
        "users_with_orders",
        "created_orders",
        "orders_delivered",
        "orders_canceled",
        (F.col("orders_delivered") / created).alias("delivered_rate"),
        (F.col("orders_canceled") / created).alias("cancel_rate"),
        to_double("_gmv").alias("total_gmv"),
        "orders_with_promo",
        rounded_ratio("orders_with_promo", created, 4).alias("promo_orders_share"),
        rounded_ratio(money_cents("_gmv"), F.col("_gmv_rows") * 100, 2).alias("aov"),
        rounded_ratio("_assign_sum", F.col("_assign_rows") * 100, 2).alias("avg_assign_minutes"),
        rounded_ratio("_delivery_sum", F.col("_delivery_rows") * 100, 2).alias("avg_delivery_minutes"),
    )


def ab_lift(metrics: DataFrame, control: str = "A", treatment: str = "B") -> DataFrame:
    """Treatment-versus-control lift of delivered rate, cancel rate and mean
    delivery minutes. No row when either arm is missing.

    Rates are rationals ``k / n``; for control ``a = ka/na`` and treatment
    ``b = kb/nb``, ``b - a = (kb*na - ka*nb) / (na*nb)`` and
    ``100 * (b - a) / a = 100 * (kb*na - ka*nb) / (nb*ka)``. Delivery minutes
    use the arms' means already rounded to 2 places.
    """
    arm = F.col("ab_group")

    def pick(name: str, value):
        return F.max(F.when(arm == name, value))

    both = metrics.where(arm.isin(control, treatment)).agg(
        F.count_if(arm == control).alias("_has_a"),
        F.count_if(arm == treatment).alias("_has_b"),
        pick(control, F.col("created_orders")).alias("na"),
        pick(treatment, F.col("created_orders")).alias("nb"),
        pick(control, F.col("orders_delivered")).alias("da"),
        pick(treatment, F.col("orders_delivered")).alias("db"),
        pick(control, F.col("orders_canceled")).alias("ca"),
        pick(treatment, F.col("orders_canceled")).alias("cb"),
        pick(control, _hundredths("avg_delivery_minutes")).alias("ha"),
        pick(treatment, _hundredths("avg_delivery_minutes")).alias("hb"),
    ).where((F.col("_has_a") > 0) & (F.col("_has_b") > 0))

    wide = "decimal(38,0)"

    def rate_lift(ka: str, kb: str):
        na, nb = F.col("na").cast(wide), F.col("nb").cast(wide)
        a, b = F.col(ka).cast(wide), F.col(kb).cast(wide)
        cross = b * na - a * nb
        return (
            rounded_ratio(a, na, 4),
            rounded_ratio(cross, na * nb, 3),
            rounded_ratio(cross * 100, nb * a, 3),
        )

    d_level, d_abs, d_pct = rate_lift("da", "db")
    c_level, c_abs, c_pct = rate_lift("ca", "cb")
    ha, hb = F.col("ha"), F.col("hb")
    return both.select(
        d_level.alias("delivered_rate"),
        d_abs.alias("diff_abs_delivered"),
        d_pct.alias("diff_pct_delivered"),
        c_level.alias("cancel_rate"),
        c_abs.alias("diff_abs_cancel"),
        c_pct.alias("diff_pct_cancel"),
        rounded_ratio(ha, F.lit(100), 4).alias("avg_delivery_minutes"),
        rounded_ratio(hb - ha, F.lit(100), 3).alias("diff_abs_delivery_minutes"),
        rounded_ratio((hb - ha) * 100, ha, 3).alias("diff_pct_delivery_minutes"),
    )


#: Numerator and denominator, per user, of each metric that is tested.
_TESTED = {
    "orders_per_user": ("orders", "users"),
    "delivered_rate": ("delivered", "orders"),
    "cancel_rate": ("canceled", "orders"),
    "aov": ("gmv", "gmv_orders"),
    "avg_delivery_minutes": ("minutes", "timed_orders"),
}


@F.pandas_udf(T.DoubleType())
def _two_sided_p(z: pd.Series) -> pd.Series:
    """Probability that a standard normal value is at least as far from 0."""
    return z.map(lambda v: math.erfc(abs(v) / math.sqrt(2)), na_action="ignore")


def _members(assignments: DataFrame) -> DataFrame:
    """``(user_id, ab_group, entered)``: users who were in one of the arms A and B throughout."""
    arm = F.col("ab_group")
    return (
        assignments.where("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            F.min(arm).alias("ab_group"),
            F.min("assigned_ts").alias("entered"),
            ((F.count(arm) == F.count("*")) & (F.min(arm) == F.max(arm))).alias("one_arm"),
        )
        .where(F.col("one_arm") & arm.isin("A", "B"))
        .drop("one_arm")
    )


def ab_test_significance(orders: DataFrame, assignments: DataFrame) -> DataFrame:
    """Five metrics of the arms A and B with their difference, its standard
    error and its p-value; always five rows.

    ``orders`` has one row per order. Only users who were in one arm
    throughout take part, with their orders since they entered it. Orders of
    one user are not independent, so the error of each ratio comes from the
    spread between users (the delta method). What can't be computed is null.
    """
    members = _members(assignments)
    placed = orders.select(
        F.col("user_id").alias("buyer"), "created_ts", "status", _order_gmv().alias("gmv"), _delivery_minutes().alias("minutes")
    )
    since = (F.col("user_id") == F.col("buyer")) & (F.col("created_ts") >= F.col("entered"))
    users = (
        members.join(placed, since, "left")
        .groupBy("user_id", "ab_group")
        .agg(
            F.lit(1).alias("users"),
            F.count("buyer").alias("orders"),
            F.count_if(F.col("status") == "delivered").alias("delivered"),
            F.count_if(F.col("status") == "canceled").alias("canceled"),
            F.coalesce(F.sum("gmv"), F.lit(0)).alias("gmv"),
            F.count("gmv").alias("gmv_orders"),
            F.coalesce(F.sum("minutes"), F.lit(0)).alias("minutes"),
            F.count("minutes").alias("timed_orders"),
        )
    )
    ratios = [
        F.struct(F.lit(name).alias("metric"), F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
        for name, (x, y) in _TESTED.items()
    ]
    points = users.select("ab_group", F.inline(F.array(*ratios)))
    total = F.nullif(F.sum("y"), F.lit(0.0))
    arms = points.groupBy("metric", "ab_group").agg((F.sum("x") / total).alias("value"), total.alias("total"))
    off = F.col("x") - F.col("value") * F.col("y")
    n = F.count(F.lit(1))
    # ``arms`` has one row per metric and arm: ten at most.
    spread = (
        points.join(F.broadcast(arms), ["metric", "ab_group"])
        .groupBy("metric")
        .pivot("ab_group", ["A", "B"])
        .agg(
            n.alias("users"),
            F.first("value").alias("value"),
            (n / F.nullif(n - 1, F.lit(0)) * F.sum(off * off) / F.first(F.col("total") * F.col("total"))).alias("variance"),
        )
    )
    metrics = orders.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, _TESTED))).alias("metric"))
    difference, error = F.col("B_value") - F.col("A_value"), F.sqrt(F.col("A_variance") + F.col("B_variance"))
    return (
        metrics.join(spread, "metric", "left")
        .select("*", difference.alias("diff"), error.alias("std_error"))
        .select(
            "metric",
            F.coalesce("A_users", F.lit(0)).alias("users_a"),
            F.coalesce("B_users", F.lit(0)).alias("users_b"),
            F.col("A_value").alias("value_a"),
            F.col("B_value").alias("value_b"),
            "diff",
            "std_error",
            F.round(_two_sided_p(F.col("diff") / F.nullif("std_error", F.lit(0.0))), 6).alias("p_value"),
        )
    )


def arm_at_order(orders: DataFrame, assignments: DataFrame) -> DataFrame:
    """Each order with the arm its user was in when ordering, and since when.

    Users may change arms. Labels stay as stored, and an assignment without an
    arm ends the arm before it. Orders before a user's first assignment, and
    those without a user, have no arm.
    """
    placed = orders.select("order_id", "user_id", "created_ts")
    arms = assignments.select("user_id", "ab_group", F.col("assigned_ts").alias("arm_since"))
    return newest_before(placed, arms, "user_id", at="created_ts", since="arm_since", values=["ab_group"])


def ab_test_adjusted(orders: DataFrame, assignments: DataFrame) -> DataFrame:
    """Differences between the arms in orders, delivered orders and revenue per
    user, as they are and without what users' earlier behaviour explains.

    ``orders`` has one row per order. A user's value before entering the
    experiment predicts the value after it; the slope of that line over both
    arms, times the earlier value, is taken out. One pass over the users
    gathers means, variances and covariances; all else follows from these.
    Always three rows; what can't be computed is null.
    """
    values = {
        "orders": F.lit(1),
        "delivered_orders": (F.col("status") == "delivered").cast("int"),
        "gmv": F.coalesce(_order_gmv().cast("double"), F.lit(0.0)),
    }
    placed = orders.where("user_id IS NOT NULL").select("user_id", "created_ts", *[c.cast("double").alias(m) for m, c in values.items()])
    since = F.col("created_ts") >= F.col("entered")
    sums = [
        F.coalesce(F.sum(F.when(when, F.col(metric))), F.lit(0.0)).alias(f"{metric}_{side}")
        for metric in values
        for side, when in (("x", ~since), ("y", since))
    ]
    users = _members(assignments).join(placed, "user_id", "left").groupBy("user_id", "ab_group").agg(*sums)
    points = users.select(
        "ab_group",
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"{m}_x").alias("x"), F.col(f"{m}_y").alias("y")) for m in values])),
    )
    arms = points.groupBy("metric").pivot("ab_group", ["A", "B"]).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x").alias("x"),
        F.avg("y").alias("y"),
        F.var_pop("x").alias("xx"),
        F.var_pop("y").alias("yy"),
        F.covar_pop("x", "y").alias("xy"),
    )

    def over_arms(moment: str) -> Column:
        return sum(F.coalesce(F.col(f"{arm}_{moment}") * F.col(f"{arm}_n"), F.lit(0.0)) for arm in "AB")

    slope = F.coalesce(over_arms("xy") / F.nullif(over_arms("xx"), F.lit(0.0)), F.lit(0.0))

    def difference(by: Column) -> Column:
        return (F.col("B_y") - by * F.col("B_x")) - (F.col("A_y") - by * F.col("A_x"))

    def error(by: Column) -> Column:
        spread = [F.col(f"{a}_yy") - 2 * by * F.col(f"{a}_xy") + by * by * F.col(f"{a}_xx") for a in "AB"]
        # The variance over n - 1, divided by n, is the one over n divided by n - 1.
        return F.sqrt(sum(F.greatest(v, F.lit(0.0)) / F.nullif(F.col(f"{a}_n") - 1, F.lit(0)) for a, v in zip("AB", spread)))

    metrics = orders.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, values))).alias("metric"))
    margin = 1.96 * F.col("adjusted_std_error")
    return (
        metrics.join(arms, "metric", "left")
        .withColumn("slope", slope)
        .select(
            "metric",
            F.coalesce("A_n", F.lit(0)).alias("users_a"),
            F.coalesce("B_n", F.lit(0)).alias("users_b"),
            difference(F.lit(0.0)).alias("diff"),
            error(F.lit(0.0)).alias("std_error"),
            difference(F.col("slope")).alias("adjusted_diff"),
            error(F.col("slope")).alias("adjusted_std_error"),
        )
        .select("*", (F.col("adjusted_diff") - margin).alias("ci_low"), (F.col("adjusted_diff") + margin).alias("ci_high"))
    )
