"""Schemas of the tables gridqc writes."""

from pyspark.sql import types as T

from gridqc.operators.tdigest import CENTROIDS

KEY_FIELDS = [
    T.StructField("collection", T.StringType()),
    T.StructField("variable", T.StringType()),
    T.StructField("level", T.DoubleType()),
    T.StructField("stratum", T.StringType()),
]
DIGEST_FIELDS = [
    T.StructField("compression", T.IntegerType()),
    T.StructField("total_weight", T.DoubleType()),
    T.StructField("vmin", T.DoubleType()),
    T.StructField("vmax", T.DoubleType()),
    T.StructField("centroids", CENTROIDS),
]

# Digests of one period (a day or a month) per slice.
DIGEST_SCHEMA = T.StructType(
    [T.StructField("model", T.StringType()), T.StructField("period", T.DateType())]
    + KEY_FIELDS + DIGEST_FIELDS)

# Published monthly baselines: a digest plus its quantile curve.
BASELINE_SCHEMA = T.StructType(
    [T.StructField("model", T.StringType()), T.StructField("year", T.IntegerType()),
     T.StructField("month", T.IntegerType()), T.StructField("id_string", T.StringType())]
    + KEY_FIELDS + DIGEST_FIELDS
    + [T.StructField("quantiles", T.ArrayType(T.DoubleType())),
       T.StructField("quantile_list", T.ArrayType(T.DoubleType()))])
