"""What jobs store holds exactly their current result, whatever ran before."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridqc.operators.stats import exact_quantiles, histogram
from gridqc.plans import audits, baselines, diagnostics, maintenance, report
from gridqc.plans.report import REPORT_PARTITIONS, REPORT_SCHEMA, report_path
from gridqc.sinks import VersionedTable, replace_in_scope


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture
def data(tmp_path, small_dir, spark):
    """A copy of the small tables that a test may change."""
    def copy(**changed):
        folder = tmp_path / f"data{len(list(tmp_path.iterdir()))}"
        for name in ("grid_values", "model_catalog", "lat_strata", "baselines"):
            table = spark.read.parquet(f"{small_dir}/{name}.parquet")
            changed.get(name, lambda t: t)(table).write.parquet(f"{folder}/{name}.parquet")
        return str(folder)
    return copy


def test_report_of_a_date_is_untouched_by_other_dates_and_folders(spark, data):
    folder, other = data(), data(baselines=lambda t: t.where("model = 'RNL4'"))
    before = rows(report.violation_report(spark, folder, "2024-02-15"))
    report.violation_report(spark, folder, "2024-02-01")
    report.violation_report(spark, other, "2024-02-15")
    assert rows(report.stored_report(spark, folder, "2024-02-15")) == before
    assert rows(report.violation_report(spark, folder, "2024-02-15")) == before


def test_partitions_that_lose_their_rows_become_empty(spark, tmp_path):
    frame = lambda r: spark.createDataFrame(r, "day int, value double")
    scope = frame([(1, None), (2, None)])
    put = lambda r, s=scope: rows(replace_in_scope(spark, frame(r), str(tmp_path / "t"), scope.schema, ["day"], s))
    assert len(put([(1, 0.5), (2, 0.7)])) == 2
    assert put([(2, 0.9)]) == ["Row(day=2, value=0.9)"]
    assert put([], frame([(2, None)])) == []


def test_a_day_reloaded_as_missing_loses_its_digests(spark, data):
    folder = data()
    first = baselines.build_daily_digests(spark, folder).where("period = '2024-02-10'").count()
    gone = F.when(F.to_date("time") == "2024-02-10", F.lit(float("nan"))).otherwise(F.col("value"))
    grid = spark.read.parquet(f"{folder}/grid_values.parquet").withColumn("value", gone).toPandas()
    spark.createDataFrame(grid).write.mode("overwrite").parquet(f"{folder}/grid_values.parquet")
    assert first > 0 == baselines.build_daily_digests(spark, folder).where("period = '2024-02-10'").count()


def test_exports_do_not_mix(spark, small_dir):
    one, two = diagnostics.EXPORT_SLICES
    diagnostics.export_slices(spark, small_dir, slices=[one]).collect()
    got = diagnostics.export_slices(spark, small_dir, slices=[two])
    assert {r.variable for r in got.select("variable").collect()} <= {two.split("|")[1]}


@pytest.mark.parametrize("job", [diagnostics.quarantine_grid_rows, diagnostics.deduplicate_cells, diagnostics.export_slices,
                                 diagnostics.purge_incomplete, audits.validate_digests, maintenance.compact_digests])
def test_a_result_outlives_later_runs(spark, small_dir, odd_dir, job):
    first = job(spark, small_dir)
    before, other = first.count(), job(spark, odd_dir)
    again = job(spark, small_dir)
    assert (first.count(), again.count()) == (before, before)
    assert other.count() == job(spark, odd_dir).count()


def test_baseline_store_follows_its_source(spark, data):
    folder = data()
    store = baselines.baseline_store(spark, folder, "follow")
    before = store.read()
    row = before.where("year = 2023 AND month = 1").first()
    store.upsert(spark.createDataFrame([{**row.asDict(), "id_string": "new"}], before.schema), baselines.BASELINE_KEY)
    assert baselines.baseline_store(spark, folder, "follow").read().count() == before.count() + 1
    changed = spark.read.parquet(f"{folder}/baselines.parquet").withColumn(
        "compression", F.when(F.expr("year = 2023 AND month = 2"), 77).otherwise(F.col("compression")))
    spark.createDataFrame(changed.collect(), changed.schema).write.mode("overwrite").parquet(f"{folder}/baselines.parquet")
    after = baselines.baseline_store(spark, folder, "follow").read()
    assert after.count() == before.count() + 1
    assert {r.month for r in after.where("compression = 77").select("month").distinct().collect()} == {2}


def test_audit_finds_a_changed_stored_row(spark, data):
    folder, day = data(), dt.date(2024, 2, 15)
    stored = report.violation_report(spark, folder, day)
    assert {r.status for r in audits.audit_report(spark, folder, day).select("status").collect()} == {"match"}
    odd = stored.orderBy("id_string", "reference_month").first()
    changed = spark.createDataFrame(stored.collect(), REPORT_SCHEMA).withColumn(
        "n_finite", F.col("n_finite") + ((F.col("id_string") == odd.id_string)
                                         & (F.col("model") == odd.model)
                                         & (F.col("reference_month") == odd.reference_month)).cast("int"))
    VersionedTable(spark, report_path(spark, folder), REPORT_SCHEMA, tuple(REPORT_PARTITIONS)).publish(changed)
    wrong = audits.audit_report(spark, folder, day).where("status <> 'match'").collect()
    assert [(r.id_string, r.reference_month) for r in wrong] == [(odd.id_string, odd.reference_month)]


def test_histogram_counts_equal_numpy(spark):
    values = np.round(np.arange(0, 10.005, 0.01), 2)
    got = histogram(spark.createDataFrame([("a", float(v)) for v in values], "k string, value double"), ["k"])
    assert [r["count"] for r in got.orderBy("bin").collect()] == np.histogram(values, 100)[0].tolist()


def test_exact_quantiles_narrow_any_range(spark):
    values = np.random.default_rng(2).lognormal(0, 6, 4000)
    df = spark.createDataFrame([("a", float(v)) for v in values], "k string, value double")
    probs = [0.0, 0.01, 0.5, 0.77, 1.0]
    got = exact_quantiles(df, ["k"], probs, max_rank_rows=5, bins=4).orderBy("p").collect()
    assert [r.value for r in got] == pytest.approx(np.quantile(values, probs).tolist())


def test_runs_of_days_with_violations(spark):
    day = lambda n: dt.date(2024, 3, n)
    counts = {1: 2, 2: 5, 3: 5, 4: 0, 5: 1, 8: 4}
    rows_in = [("M", day(d), day(1), "c|v|None|S", "c", "v", None, "S", 9, 1 if n else 0, max(n - 1, 0), n,
                0.0, 1.0, None, None) for d, n in counts.items()]
    got = report.violation_runs(spark.createDataFrame(rows_in, REPORT_SCHEMA)).orderBy("first_day").collect()
    assert [(r.first_day, r.last_day, r.n_days, r.left, r.right, r.total, r.worst_day) for r in got] == [
        (day(1), day(3), 3, 3, 9, 12, day(2)), (day(5), day(5), 1, 1, 0, 1, day(5)),
        (day(8), day(8), 1, 1, 3, 4, day(8))]
