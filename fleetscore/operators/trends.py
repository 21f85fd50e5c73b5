"""Members of every dimension over time: week beside week, and what moved a figure from month to month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscore.operators import metrics
from fleetscore.operators.landing import utc_day
from fleetscore.schema import SCORECARD_DIMENSIONS, STATUS_DELIVERED

WEEKLY_FIGURES = ("deliveries", "on_time_pct", "delayed_pct", "avg_cost", "avg_rating")
NO_BAND = "no band"


def weekly_scorecards(clean: DataFrame) -> DataFrame:
    """Service, cost and rating per dimension, member and week (from Monday, UTC), beside the week just before.

    Weeks are compared after all rows are counted. A member without rows in the week before has
    null there; an older week never stands in.
    """
    day = utc_day("recorded_at")
    dated = clean.where("recorded_at is not null").withColumn("week", F.date_sub(day, F.weekday(day)))
    stacked = metrics.stack_dimensions(dated, SCORECARD_DIMENSIONS, [*metrics.MEASURE_INPUTS, "week"]).where("dim_value is not null")
    weeks = stacked.groupBy("dimension", "dim_value", "week").agg(*metrics.partial_measures())
    share = lambda part: F.col(part).cast("double") / F.col("_n") * 100
    figures = weeks.select(
        "dimension", "dim_value", "week", F.col("_n").alias("deliveries"), share("_k_delivered").alias("on_time_pct"),
        share("_k_delayed_flag").alias("delayed_pct"), metrics.mean_of("cost").alias("avg_cost"), metrics.mean_of("rating").alias("avg_rating"),
    )
    before = F.expr(f"lag(struct(week, {', '.join(WEEKLY_FIGURES)})) over (partition by dimension, dim_value order by week)")
    follows = F.date_add("before.week", 7) == F.col("week")
    previous = [F.when(follows, F.col(f"before.{c}")).alias(f"prev_{c}") for c in WEEKLY_FIGURES]
    return figures.withColumn("before", before).select("dimension", "dim_value", "week", *WEEKLY_FIGURES, *previous)


def kpi_change_drivers(clean: DataFrame) -> DataFrame:
    """Per measure, month and member: how much it moved the network's figure since the month before, by its volume and by its own change.

    A month's totals count once for the month itself and once as the past of the next, so both
    stand in one row after a sum and no months are joined. A dimension's effects add up to the
    change of the figure.
    """
    dated = clean.where("recorded_at is not null").withColumn("month", F.trunc(utc_day("recorded_at"), "month"))
    stacked = metrics.stack_dimensions(dated, SCORECARD_DIMENSIONS, ["delivery_status", "delivery_cost", "month"])
    on_time = F.when(F.col("delivery_status") == STATUS_DELIVERED, 100).otherwise(0)
    exact = lambda value: F.coalesce(F.sum(value.cast(metrics.EXACT_SUM)), F.lit(0).cast(metrics.EXACT_SUM))
    totals = stacked.groupBy("dimension", F.coalesce("dim_value", F.lit(NO_BAND)).alias("dim_value"), "month").agg(
        F.count("*").alias("rows"), exact(on_time).alias("points"), F.count("delivery_cost").alias("costs"), exact(F.col("delivery_cost")).alias("cost")
    )
    of_measure = "stack(2, 'on_time_pct', rows, points, 'avg_cost', costs, cost) as (measure, n, total)"
    months = totals.selectExpr("dimension", "dim_value", "month", of_measure).where("n > 0")
    zero = F.lit(0).cast("long"), F.lit(0).cast(metrics.EXACT_SUM)
    own = (F.col("n"), F.col("total"))

    def part(month: Column, *values: Column) -> Column:
        return F.struct(*[v.alias(name) for v, name in zip((month, *values), ("month", "n", "total", "prev_n", "prev_total"), strict=True)])

    twice = F.inline(F.array(part(F.col("month"), *own, *zero), part(F.add_months("month", 1), *zero, *own)))
    sums = [F.sum(c).alias(c) for c in ("n", "total", "prev_n", "prev_total")]
    key = ["measure", "month", "dimension", "dim_value"]
    both = months.select("measure", "dimension", "dim_value", twice).groupBy(*key).agg(*sums)
    all_of = {f"all_{c}": F.expr(f"sum({c}) over (partition by measure, month, dimension)") for c in ("n", "total", "prev_n", "prev_total")}
    both = both.withColumns(all_of).where("all_n > 0 and all_prev_n > 0")

    def ratio(part: str, whole: str) -> Column:
        return F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double"))

    both = both.withColumns(
        {"share": ratio("n", "all_n"), "prev_share": ratio("prev_n", "all_prev_n"), "average": ratio("total", "n"), "prev_average": ratio("prev_total", "prev_n")}
    )
    now, past = F.coalesce("average", "prev_average"), F.coalesce("prev_average", "average")
    mix = (F.col("share") - F.col("prev_share")) * (now + past - ratio("all_total", "all_n") - ratio("all_prev_total", "all_prev_n")) / 2
    rate = (now - past) * (F.col("share") + F.col("prev_share")) / 2
    return both.select(*key, "share", "prev_share", "average", "prev_average", mix.alias("mix_effect"), rate.alias("rate_effect"))


def delay_alerts(daily: DataFrame, min_rows: int = 30, min_deviations: float = 3.0) -> DataFrame:
    """Days on which a partner runs clearly later than over its seven calendar days before.

    ``daily`` holds ``deliveries`` and ``late`` per partner and day. Without rows in the week
    before there is no usual share, and no alert.
    """
    week = Window.partitionBy("delivery_partner").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    share, usual = F.col("late") / F.col("deliveries"), F.sum("late").over(week) / F.sum("deliveries").over(week)
    compared = daily.withColumns({"share": share, "usual": usual})
    chance = F.sqrt(F.col("usual") * (1 - F.col("usual")) / F.col("deliveries"))
    alert = (F.col("deliveries") >= min_rows) & (F.col("share") > F.col("usual") + min_deviations * chance)
    return compared.select(
        "delivery_partner", "day", "deliveries", (F.col("share") * 100).alias("delayed_pct"), (F.col("usual") * 100).alias("usual_pct"),
        F.coalesce(alert, F.lit(False)).alias("alert"),
    )
