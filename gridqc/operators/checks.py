"""Fences from stored baselines and counts of values outside them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridqc.functions.keys import KEY, slice_id
from gridqc.functions.predicates import is_finite
from gridqc.functions.quantiles import fence_columns
from gridqc.functions.time import REFERENCE_OFFSETS
from gridqc.operators.sizing import join_on_keys, small_side

BASELINE_PK = ["model", "year", "month", "id_string"]


def distinct_baselines(baselines: DataFrame) -> DataFrame:
    """One row per stored baseline key (repeated copies collapse)."""
    return baselines.dropDuplicates(BASELINE_PK)


def usable_baselines(baselines: DataFrame) -> DataFrame:
    """Baselines whose quantile values and probabilities are both present."""
    return distinct_baselines(baselines).where(
        F.col("quantiles").isNotNull() & F.col("quantile_list").isNotNull())


def baselines_of_months(baselines: DataFrame, months) -> DataFrame:
    """Stored baselines of the given months (first-of-month dates) only.

    The test is on the stored ``year`` and ``month`` columns, so the Parquet
    reader can skip row groups (or partitions) of other months.
    """
    from functools import reduce
    tests = [(F.col("year") == m.year) & (F.col("month") == m.month) for m in months]
    return baselines.where(reduce(lambda a, b: a | b, tests, F.lit(False)))


def baseline_fences(baselines: DataFrame, **fence_args) -> DataFrame:
    """(model, year, month, id_string, KEY, fence_low, fence_high) per usable baseline."""
    low, high = fence_columns(F.col("quantiles"), F.col("quantile_list"), **fence_args)
    return usable_baselines(baselines).select(
        "model", "year", "month", "id_string", *KEY,
        low.alias("fence_low"), high.alias("fence_high"))


def fences_by_data_month(baselines: DataFrame, offsets=REFERENCE_OFFSETS,
                         **fence_args) -> DataFrame:
    """Fences laid out per data month, one column pair per history offset.

    A baseline of month m serves data of months m+k for every offset k.
    Pivoting to one row per (model, KEY, data month) lets each cell meet all
    of its reference months in a single broadcast join, without tripling rows.
    """
    f = baseline_fences(baselines, **fence_args)
    base_month = F.make_date(F.col("year"), F.col("month"), F.lit(1))
    per_k = f.select("model", *KEY, "fence_low", "fence_high",
                     F.explode(F.array(*[F.lit(k) for k in offsets])).alias("k"),
                     base_month.alias("_bm"))
    per_k = per_k.withColumn("data_month", F.add_months("_bm", F.col("k")))
    aggs = []
    for k in offsets:
        hit = F.col("k") == k
        aggs += [F.max(F.when(hit, F.lit(True))).alias(f"has_{k}"),
                 F.max(F.when(hit, F.col("fence_low"))).alias(f"low_{k}"),
                 F.max(F.when(hit, F.col("fence_high"))).alias(f"high_{k}")]
    return per_k.groupBy("model", *KEY, "data_month").agg(*aggs)


def count_violations(cells: DataFrame, fences_wide: DataFrame, group_cols: list[str],
                     offsets=REFERENCE_OFFSETS, value: str = "value") -> DataFrame:
    """Per group and reference month: finite cells and those strictly outside the fence.

    ``cells`` carries ``model``, KEY, ``data_month``, ``value`` and the
    ``group_cols``.  Cells of slices without any usable baseline drop out in
    the join; non-finite values stay in so an all-NaN slice still reports
    zero counts.  The result has one row per group and offset whose
    baseline exists.
    """
    fw = small_side(fences_wide)
    joined = join_on_keys(cells, fw, ["model", "data_month"] + KEY, "inner")
    v = F.col(value)
    fin = is_finite(v)
    aggs = [F.count_if(fin).alias("n_finite")]
    for k in offsets:
        low, high = F.col(f"low_{k}"), F.col(f"high_{k}")
        aggs += [F.max(f"has_{k}").alias(f"has_{k}"),
                 F.max(low).alias(f"low_{k}"), F.max(high).alias(f"high_{k}"),
                 F.count_if(fin & ~F.isnan(low) & (v < low)).alias(f"left_{k}"),
                 F.count_if(fin & ~F.isnan(high) & (v > high)).alias(f"right_{k}")]
    counted = joined.groupBy(*group_cols).agg(*aggs)
    per_k = F.explode(F.array(*[
        F.struct(F.lit(k).alias("k"), F.col(f"has_{k}").alias("has"),
                 F.col(f"low_{k}").alias("fence_low"), F.col(f"high_{k}").alias("fence_high"),
                 F.col(f"left_{k}").alias("left"), F.col(f"right_{k}").alias("right"))
        for k in offsets]))
    out = counted.select(*group_cols, "n_finite", per_k.alias("_r")).where(F.col("_r.has"))
    return out.select(
        *group_cols,
        F.add_months(F.col("data_month"), -F.col("_r.k")).alias("reference_month"),
        "n_finite",
        F.col("_r.left").alias("no_of_violations_left"),
        F.col("_r.right").alias("no_of_violations_right"),
        (F.col("_r.left") + F.col("_r.right")).alias("no_of_total_violations"),
        F.col("_r.fence_low").alias("fence_low"),
        F.col("_r.fence_high").alias("fence_high"))


def attach_quantiles(report: DataFrame, baselines: DataFrame) -> DataFrame:
    """Copy each report row's baseline quantile arrays, joined after aggregation."""
    q = usable_baselines(baselines).select(
        "model", *KEY, F.make_date("year", "month", F.lit(1)).alias("reference_month"),
        F.col("quantiles").alias("quantile_values"), F.col("quantile_list").alias("q_list"))
    return join_on_keys(report, small_side(q), ["model", "reference_month"] + KEY, "left")


def with_id(df: DataFrame) -> DataFrame:
    return df.withColumn("id_string", slice_id())


def incomplete_rows(df: DataFrame, optional: tuple[str, ...] = ("level",)) -> DataFrame:
    """Rows with a missing field: a column NULL, or a floating-point column NaN.

    Columns in ``optional`` may be NULL by design (``level`` is NULL for
    2-D fields); they count as missing only when NaN.
    """
    from functools import reduce
    from pyspark.sql import types as T
    tests = []
    for f in df.schema.fields:
        is_float = isinstance(f.dataType, (T.DoubleType, T.FloatType))
        test = F.isnan(f.name) if is_float else F.lit(False)
        if f.name not in optional:
            test = test | F.col(f.name).isNull()
        tests.append(F.coalesce(test, F.lit(False)))
    return df.where(reduce(lambda a, b: a | b, tests))

