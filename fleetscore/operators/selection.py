"""Dashboard selections: seven lists of display labels, one per filter dimension.

A selection is a ``dict`` from dimension key (``partner``, ``region``,
``mode``, ``vehicle``, ``weather``, ``package``, ``status``) to a list of
labels. An omitted (or ``None``) dimension is unfiltered; an empty list
matches nothing. Labels match cleaned values ignoring case and outer white
space.

Saved views apply many selections at once. Rather than pairing every delivery
with every view, deliveries are first aggregated into partial measures per
distinct *slice* (the seven cleaned labels together), of which there are as
many as the labels combine to.
Slices are then matched to views and the partials merged per view.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscore.functions.expressions import normalize_pick, title_case
from fleetscore.operators import metrics
from fleetscore.schema import FILTER_DIMENSIONS
from fleetscore.session import checkpoint_dir

SLICE_COLUMNS = tuple(column for _, column, _ in FILTER_DIMENSIONS)
_COLUMN_OF = {key: column for key, column, _ in FILTER_DIMENSIONS}


def selection_predicate(selection: Mapping[str, Sequence[str] | None] | None) -> Column:
    """AND of one IN-list per filtered dimension, on cleaned values."""
    cond = F.lit(True)
    for key, labels in (selection or {}).items():
        if key not in _COLUMN_OF:
            raise ValueError(f"unknown selection dimension {key!r}; expected one of {sorted(_COLUMN_OF)}")
        if labels is None:
            continue
        values = sorted({label.strip().lower() for label in labels if label is not None})
        cond = cond & (F.col(_COLUMN_OF[key]).isin(values) if values else F.lit(False))
    return cond


def filter_deliveries(df: DataFrame, selection: Mapping[str, Sequence[str] | None] | None) -> DataFrame:
    """Rows passing every list of the selection, unchanged; repeats kept."""
    return df.where(selection_predicate(selection))


def filter_options(clean: DataFrame) -> DataFrame:
    """Selectable display labels per dimension: (dimension, label, position).

    Labels are title-cased cleaned values; values equal after title-casing
    give one row; position is the code-point order within the dimension.
    Distinct labels are found map-side, so only a handful of rows shuffle.
    """
    from pyspark.sql import Window

    pairs = F.array(
        *[F.struct(F.lit(heading).alias("dimension"), F.col(column).alias("value")) for _, column, heading in FILTER_DIMENSIONS]
    )
    labels = (
        clean.select(F.inline(pairs))
        .groupBy("dimension", "value")
        .agg(F.lit(1).alias("one"))
        .select("dimension", title_case(F.col("value")).alias("label"))
        .where(F.col("label").isNotNull())
        .distinct()
    )
    w = Window.partitionBy("dimension").orderBy(F.col("label").cast("binary"))
    return labels.withColumn("position", F.row_number().over(w).cast("int"))


def display_labels(clean: DataFrame) -> DataFrame:
    """Every distinct cleaned value of the seven filter columns with its display label."""
    pairs = F.array(
        *[F.struct(F.lit(column).alias("column_name"), F.col(column).alias("value")) for _, column, _ in FILTER_DIMENSIONS]
    )
    return (
        clean.select(F.inline(pairs))
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.lit(1).alias("one"))
        .select("column_name", "value", title_case(F.col("value")).alias("label"))
    )


def normalized_views(views: DataFrame) -> DataFrame:
    """Saved views with picks reduced to distinct cleaned values; one row per view id."""
    cols = [F.col("view_id")]
    for key, _, _ in FILTER_DIMENSIONS:
        picks = F.col(f"{key}_picks")
        cleaned = F.array_distinct(F.filter(F.transform(picks, normalize_pick), lambda x: x.isNotNull()))
        cols.append(F.when(picks.isNotNull(), cleaned).alias(f"{key}_picks"))
    # A repeated view id is the same view saved twice: keep one of its rows.
    return views.select(*cols).dropDuplicates(["view_id"])


def slice_partials(clean: DataFrame) -> DataFrame:
    """Partial measures per distinct combination of the seven filter labels."""
    keep = list(dict.fromkeys([*metrics.MEASURE_INPUTS, *SLICE_COLUMNS]))
    return clean.select(*keep).groupBy(*SLICE_COLUMNS).agg(*metrics.partial_measures())


def match_views(slices: DataFrame, views: DataFrame) -> DataFrame:
    """(view_id, slice columns, partials) for every slice a view keeps.

    For each dimension a slice's label looks up the views that pick it; together
    with the views that leave the dimension open these accept the slice there.
    Views accepting it in all seven dimensions keep it. Only equality joins on
    labels are needed, so no slice meets a view that does not want it.
    """
    checkpoint_dir(slices.sparkSession)
    v = normalized_views(views).checkpoint()
    matched, accepted = slices, None
    for key, column, _ in FILTER_DIMENSIONS:
        picks, label = F.col(f"{key}_picks"), f"_label_{key}"
        picked = v.select("view_id", F.explode(picks).alias(label)).groupBy(label).agg(F.collect_list("view_id").alias(f"_views_{key}"))
        matched = matched.join(picked, F.col(column) == F.col(label), "left")
        left_open = v.where(picks.isNull()).agg(F.collect_list("view_id")).scalar()
        here = F.concat(left_open, F.coalesce(f"_views_{key}", F.array().cast("array<long>")))
        accepted = here if accepted is None else F.array_intersect(accepted, here)
    return matched.select(F.explode(accepted).alias("view_id"), *slices.columns)


def saved_view_kpis(clean: DataFrame, views: DataFrame) -> DataFrame:
    """The fifteen KPIs per view with at least one matching row."""
    matched = match_views(slice_partials(clean), views)
    return matched.groupBy("view_id").agg(*metrics.merged_measures()).select("view_id", *metrics.kpi_projection())


def saved_view_scorecards(clean: DataFrame, views: DataFrame) -> DataFrame:
    """Partner scorecard per view, for partners present among the view's rows."""
    matched = match_views(slice_partials(clean), views)
    return (
        matched.groupBy("view_id", "delivery_partner")
        .agg(*metrics.merged_measures())
        .select("view_id", "delivery_partner", *metrics.scorecard_projection())
    )


def saved_view_deliveries(clean: DataFrame, views: DataFrame) -> DataFrame:
    """Rows each view keeps; 0 for a view that keeps none."""
    matched = match_views(slice_partials(clean), views)
    counts = matched.groupBy("view_id").agg(F.sum("_n").alias("matched_rows"))
    ids = normalized_views(views).select("view_id")
    return ids.join(counts, "view_id", "left").select(
        "view_id", F.coalesce(F.col("matched_rows"), F.lit(0)).cast("long").alias("matched_rows")
    )


def view_selection(view_row) -> dict[str, list[str] | None]:
    """A saved-view row (as returned by ``first()``) as a selection dict."""
    return {key: (list(view_row[f"{key}_picks"]) if view_row[f"{key}_picks"] is not None else None)
            for key, _, _ in FILTER_DIMENSIONS}


VIEW_RANKINGS = (
    ("delivery_partner", "on_time_pct", "desc"),
    ("region", "on_time_pct", "desc"),
    ("delivery_mode", "avg_cost", "desc"),
)


def saved_view_ranked_scorecards(clean: DataFrame, views: DataFrame, orderings=VIEW_RANKINGS) -> DataFrame:
    """Per saved view, the partner, region and mode scorecards ranked as the
    overview shows them: (view_id, dimension, measure, direction, dim_value,
    metric_value, position), ties by member, nulls last.

    Matched slices are re-stacked per dimension and merged per (view, member);
    the ranking window partitions by view and ordering, so each window holds
    one view's members of one dimension.
    """
    from pyspark.sql import Window

    matched = match_views(slice_partials(clean), views)
    dims = sorted({d for d, _, _ in orderings})
    stacked = matched.select(
        "view_id",
        F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("dim_value")) for d in dims])),
        *[c for c in matched.columns if c.startswith("_")],
    )
    cards = (
        stacked.groupBy("view_id", "dimension", "dim_value")
        .agg(*metrics.merged_measures())
        .select("view_id", "dimension", "dim_value", *metrics.scorecard_projection())
    )
    structs = [
        F.struct(
            F.lit(d).alias("dimension_"),
            F.lit(m).alias("measure"),
            F.lit(dirn).alias("direction"),
            (F.col("dimension") == d).alias("hit"),
            F.col(m).cast("double").alias("metric_value"),
        )
        for d, m, dirn in orderings
    ]
    ranked = (
        cards.select("view_id", "dim_value", F.inline(F.array(*structs)))
        .where("hit")
        .withColumnRenamed("dimension_", "dimension")
        .withColumn("_key", F.when(F.col("direction") == "desc", -F.col("metric_value")).otherwise(F.col("metric_value")))
    )
    w = Window.partitionBy("view_id", "dimension", "measure", "direction").orderBy(
        F.col("_key").asc_nulls_last(), F.col("dim_value").asc()
    )
    return ranked.select(
        "view_id", "dimension", "measure", "direction", "dim_value", "metric_value",
        F.row_number().over(w).cast("int").alias("position"),
    )
