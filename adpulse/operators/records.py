"""Nested records: flattening struct columns and reading JSON records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.session import new_run_dir


def _leaves(dtype: T.DataType, path: list[str]):
    if isinstance(dtype, T.StructType):
        for f in dtype.fields:
            yield from _leaves(f.dataType, [*path, f.name])
    else:
        yield path


def flatten_records(df: DataFrame, sep: str = "_", as_strings: bool = False) -> DataFrame:
    """Every nested struct leaf becomes a column named by its path joined with ``sep``.

    Scalars and arrays stay as they are (arrays are not exploded); a null
    struct gives null leaves; types are kept, or with ``as_strings`` every leaf
    becomes text, lists as JSON. Two leaves mapping to the same
    name raise instead of silently overwriting each other.
    """
    cols = []
    seen: dict[str, str] = {}
    for field in df.schema.fields:
        for path in _leaves(field.dataType, [field.name]):
            name = sep.join(path)
            dotted = ".".join(f"`{p}`" for p in path)
            if name in seen:
                raise ValueError(f"flattened name {name} is produced by {seen[name]} and {dotted}")
            seen[name] = dotted
            cols.append((_as_text(df, dotted) if as_strings else F.col(dotted)).alias(name))
    return df.select(*cols)


def _as_text(df: DataFrame, column: str) -> Column:
    nested = isinstance(df.select(column).schema[0].dataType, (T.ArrayType, T.MapType))
    return F.to_json(column) if nested else F.col(column).cast("string")


def record_fields(df: DataFrame, key: str, record: str, sep: str = "_") -> DataFrame:
    """The fields of JSON texts whose structure nobody knows beforehand: a row per record and field.

    Returns ``key``, ``path`` (the field names from the outermost on, joined with
    ``sep``) and ``value``, always text; lists stay one value as JSON. Null fields
    and empty objects give no row. Text that is no JSON is kept as a value without
    path. Objects are opened level by level, and only those still closed take part
    in the next round, so the number of jobs follows the depth of the records.
    """
    spark = df.sparkSession
    folder = new_run_dir(spark, "record_fields")
    parsed = F.try_parse_json(record)
    nodes = df.where(F.col(record).isNotNull()).select(key, F.when(parsed.isNull(), F.col(record)).alias("value"),
                                                       F.lit(None).cast("string").alias("path"), parsed.alias("node"))
    level = 0
    while True:
        kind = F.schema_of_variant("node")
        nodes = nodes.withColumn("is_open", F.coalesce(kind.startswith("OBJECT"), F.lit(False)))
        text = F.when(kind.startswith("ARRAY"), F.to_json("node")).otherwise(F.variant_get("node", "$", "string"))
        value = F.when(~F.col("is_open"), F.coalesce("value", text))
        nodes.select(key, "path", value.alias("value"), F.when(F.col("is_open"), F.col("node")).alias("node")).where(
            "value is not null or node is not null").write.parquet(f"{folder}/level={level}")
        closed = spark.read.parquet(f"{folder}/level={level}").where("node is not null")
        if closed.isEmpty():
            return spark.read.option("basePath", folder).parquet(f"{folder}/level=*").where("node is null").select(key, "path", "value")
        fields = closed.lateralJoin(spark.tvf.variant_explode(F.col("node").outer()).toDF("_at", "_field", "_child"))
        nodes = fields.select(key, F.lit(None).cast("string").alias("value"), F.concat_ws(sep, "path", "_field").alias("path"), F.col("_child").alias("node"))
        level += 1


def records_to_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
                     sampling_ratio: float = 1.0) -> DataFrame:
    """JSON-lines records with differing keys as one table holding the union of their keys.

    Without ``schema`` Spark infers it over the records (``sampling_ratio``
    of them; 1.0 sees every key); a record lacking a key gets null there.
    Passing the schema skips the inference pass, which is what a production
    feed should do.
    """
    reader = spark.read.option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("samplingRatio", sampling_ratio)
    return reader.json(path)


def records_from_column(df: DataFrame, col: str, schema: T.StructType, keep: list[str] | None = None) -> DataFrame:
    """Parse a JSON text column with a known union schema into columns."""
    parsed = F.from_json(F.col(col), schema)
    return df.select(*(keep or []), parsed.alias("_r")).select(*(keep or []), "_r.*")
