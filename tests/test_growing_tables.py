"""Tables that grow file by file equal those built at once, and readers always find them."""

import threading

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of_spark
from fleetscore.operators import quarantine, summaries, unique
from fleetscore.plans import batch
from fleetscore.plans.common import clean_records
from fleetscore.schema import SOURCE_COLUMNS
from fleetscore.sources import snapshots
from fleetscore.sources.readers import InputNotFoundError, read_delivery_records


def test_files_merged_one_by_one_equal_all_at_once(spark, odd, tmp_path):
    landed = read_delivery_records(spark, odd)
    late = F.col("received_at") >= "2026-03-01"
    unique.merge_landed(spark, landed, f"{tmp_path}/once")
    unique.merge_landed(spark, landed.where(~late), f"{tmp_path}/steps")
    before = {r["folder"] for r in snapshots.read_latest(spark, f"{tmp_path}/steps/days").collect()}
    unique.merge_landed(spark, landed.where(late), f"{tmp_path}/steps")
    after = {r["folder"] for r in snapshots.read_latest(spark, f"{tmp_path}/steps/days").collect()}
    once, steps = (unique.read_unique(spark, f"{tmp_path}/{name}") for name in ("once", "steps"))
    assert_same_rows(rows_of_spark(steps), rows_of_spark(once))
    assert len(before & after) > 20  # days without a new row stay where they are


def test_repeated_input_changes_only_copies(spark, sf0001, tmp_path):
    landed = read_delivery_records(spark, sf0001)
    unique.merge_landed(spark, landed, f"{tmp_path}/single")
    unique.merge_landed(spark, landed.union(landed), f"{tmp_path}/double")
    single, double = (unique.read_unique(spark, f"{tmp_path}/{name}") for name in ("single", "double"))
    assert single.agg(F.sum("copies")).first()[0] == landed.count()
    assert_same_rows(rows_of_spark(double), rows_of_spark(single.withColumn("copies", F.col("copies") * 2)))


def test_empty_landing_makes_an_empty_table(spark, sf0001, tmp_path):
    unique.merge_landed(spark, read_delivery_records(spark, sf0001).limit(0), f"{tmp_path}/none")
    table = unique.read_unique(spark, f"{tmp_path}/none")
    assert table.count() == 0 and tuple(table.columns) == unique.UNIQUE_COLUMNS


@pytest.mark.parametrize("bad_only", [True, False])
def test_split_tables_together_are_the_clean_rows(spark, odd, tmp_path, bad_only):
    clean = clean_records(spark, odd)
    clean = clean.where("delivery_rating is null") if bad_only else clean
    counts = quarantine.write_split(clean, f"{tmp_path}/split")
    accepted, bad = quarantine.read_split(spark, f"{tmp_path}/split", clean)
    assert counts == {"accepted": accepted.count(), "quarantined": bad.count()}
    assert_same_rows(rows_of_spark(accepted.union(bad.drop("failed_checks"))), rows_of_spark(clean))


def test_summaries_of_files_add_up(spark, odd, tmp_path):
    """KPIs are exact; estimates stay within their bounds whether files come together or one by one."""
    clean = clean_records(spark, odd)
    halves = [clean.where(F.col("received_at") < "2026-03-01"), clean.where(F.col("received_at") >= "2026-03-01")]
    for number, half in enumerate(halves):
        summaries.summarize(half).write.parquet(f"{tmp_path}/store/batch={number}")
    stored = spark.read.parquet(f"{tmp_path}/store").drop("batch")
    for picks in (None, {"region": [" NORTH ", "south"]}, {"mode": ["express"]}):
        rows = batch.selection.filter_deliveries(clean, picks)
        found = summaries.answer_selection(stored, picks).first()
        assert_same_rows([tuple(found)[:15]], rows_of_spark(batch.metrics.network_kpis(rows)))
        exact = rows.select("delivery_id").distinct().count()
        assert abs(found["approx_ids"] - exact) <= 0.05 * exact + 1
        for column, names in {"delivery_time_hours": "hours", "delivery_cost": "cost"}.items():
            values = [r[0] for r in rows.select(column).dropna().collect()]
            for share, name in ((0.5, "p50"), (0.9, "p90")):
                value, slack = found[f"{name}_{names}"], max(1, 0.01 * len(values))
                assert sum(v < value for v in values) + 1 - slack <= share * len(values) <= sum(v <= value for v in values) + slack
    assert summaries.answer_selection(stored, {"region": []}).count() == 0


def test_export_is_cleaned_once(spark, sf0001, tmp_path):
    """The CSV export is made for the test; the stored table must answer without reading it again."""
    export, store = f"{tmp_path}/deliveries.csv", f"{tmp_path}/store"
    read_delivery_records(spark, sf0001).select(*SOURCE_COLUMNS).write.option("header", True).option("escape", '"').option("quoteAll", True).csv(export)
    first = batch.csv_dashboard(spark, export, store=store).collect()
    again = batch.csv_dashboard(spark, export, store=store)
    assert not [name for name in again.inputFiles() if ".csv" in name]
    assert_same_rows(map(tuple, again.collect()), map(tuple, first))
    assert batch.csv_dashboard(spark, export, {"region": []}, store).count() == 0
    with pytest.raises(InputNotFoundError):
        batch.csv_dashboard(spark, f"{tmp_path}/missing.csv", store=store)


def test_readers_always_find_a_complete_table(spark, tmp_path):
    table, seen, done = f"{tmp_path}/result", [], threading.Event()
    snapshots.publish(spark.range(10), table, 0)

    def poll() -> None:
        while not done.is_set():
            seen.append(snapshots.read_latest(spark, table).count())

    reader = threading.Thread(target=poll)
    reader.start()
    for version in range(1, 6):
        snapshots.publish(spark.range(10 * (version + 1)), table, version)
    done.set()
    reader.join()
    assert seen == sorted(seen) and set(seen) <= {10, 20, 30, 40, 50, 60}
    snapshots.publish(spark.range(3), table, 5)  # a batch that runs again leaves its result alone
    assert snapshots.read_latest(spark, table).count() == 60


def test_split_needs_no_sort(spark, sf0001, tmp_path, monkeypatch):
    key, during, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda *to, **how: (during.append(spark.conf.get(key)), write(*to, **how)))
    usual = spark.conf.get(key)
    quarantine.write_split(clean_records(spark, sf0001), f"{tmp_path}/split")
    assert during == ["2"]  # one open file for each table, so no task sorts
    assert spark.conf.get(key) == usual


def test_merge_moves_rows_once_and_splits_large_days(spark, sf0001, monkeypatch, capsys):
    landed = read_delivery_records(spark, sf0001)
    monkeypatch.setattr(unique, "PART_ROWS", 10)
    dealt = unique.dealt_by_day(unique.as_deliveries(landed))
    assert dealt.groupBy("day").agg(F.count_distinct("part").alias("parts")).agg(F.max("parts")).first()[0] > 1
    merged = unique.merge_copies(dealt)
    merged.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert merged.agg(F.sum("copies")).first()[0] == landed.count()
    assert merged.select("identity").distinct().count() == merged.count()


def test_split_leaves_the_session_fit_for_models(spark, sf0001):
    batch.delivery_quarantine(spark, sf0001)
    assert batch.delay_risk_model(spark, sf0001).limit(1).count() == 1
