"""Audits flag stored results that raw data and the baseline store no longer support."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridqc.plans.audits import audit_counts
from gridqc.plans.report import violation_report
from gridqc.sources import tables


def test_report_audit_flags_a_tampered_row(spark, small_dir):
    stored = violation_report(spark, small_dir, "2024-02-15").cache()
    victim = stored.orderBy("model", "reference_month", "id_string").first()
    is_victim = ((F.col("model") == victim.model) & (F.col("id_string") == victim.id_string)
                 & (F.col("reference_month") == victim.reference_month))
    # A stored row altered by hand: one more left violation than the data holds.
    tampered = stored.withColumn(
        "no_of_violations_left",
        F.when(is_victim, F.col("no_of_violations_left") + 1).otherwise(F.col("no_of_violations_left")))
    grid = tables.grid_values(spark, small_dir)
    args = (grid, tables.model_catalog(spark, small_dir), tables.lat_strata(spark, small_dir),
            tables.baselines(spark, small_dir), "2024-02-15")
    clean = audit_counts(stored, *args)
    assert {r.status for r in clean.select("status").distinct().collect()} == {"match"}
    flagged = audit_counts(tampered, *args).where(F.col("status") != "match").collect()
    assert [(r.model, r.id_string, r.reference_month, r.status) for r in flagged] == [
        (victim.model, victim.id_string, victim.reference_month, "mismatch")]
    missing = audit_counts(stored.where(~is_victim), *args).where(F.col("status") != "match")
    assert [r.status for r in missing.collect()] == ["missing_in_report"]
