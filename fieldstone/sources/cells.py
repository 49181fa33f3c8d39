"""Wide-column data: SequenceFile records to cells, and cells to one row per key with a map per family.

A record's key is the row key (UTF-8 bytes); its value is a JSON array of cells
``{family, qualifier, ts (microseconds), value (base64)}``. The SequenceFile is read with the
RDD API (Spark's only SequenceFile reader) straight into a DataFrame of raw bytes; decoding,
validation and reshaping are DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldstone.functions.strict_json import StrictJson

CELL = "family string, qualifier string, ts bigint, value string"


def read_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    """(key binary, value binary) for every record of the SequenceFile(s) at ``path``."""
    rdd = spark.sparkContext.sequenceFile(path, "org.apache.hadoop.io.BytesWritable",
                                          "org.apache.hadoop.io.BytesWritable")
    return spark.createDataFrame(rdd.map(lambda kv: (bytes(kv[0]), bytes(kv[1]))), "key binary, value binary")


def decode_json_cells(value: Column) -> Column:
    """Default decoder: the value is a UTF-8 JSON array of cells; NULL when it is not."""
    reader = StrictJson(T.ArrayType(T.StructType.fromDDL(CELL)))
    raw = reader.parse(F.decode(value, "UTF-8"))
    return F.when(reader.fits(raw), reader.value(raw))


def cells_of(records: DataFrame, decode=decode_json_cells) -> tuple[DataFrame, DataFrame]:
    """(cells, rejects) from raw records. Cells: row_key, family, qualifier, ts, value.

    A record is rejected when its value does not decode to an array of complete cells.
    """
    parsed = records.select(F.decode("key", "UTF-8").alias("row_key"), "key", "value",
                            decode(F.col("value")).alias("_cells"))
    complete = F.forall("_cells", lambda c: c.isNotNull() & c["family"].isNotNull() & c["qualifier"].isNotNull()
                        & c["ts"].isNotNull() & F.try_to_binary(c["value"], F.lit("base64")).isNotNull())
    ok = F.coalesce(F.col("_cells").isNotNull() & complete, F.lit(False))
    cells = (parsed.where(ok).select("row_key", F.inline("_cells"))
             .select("row_key", "family", "qualifier", F.timestamp_micros("ts").alias("ts"),
                     F.unbase64("value").alias("value")))
    rejects = parsed.where(~ok).select("key", "value", F.lit("value is not a JSON array of cells").alias("reason"))
    return cells, rejects


def column_families(cells: DataFrame, families: Sequence[str]) -> DataFrame:
    """One row per row key with a qualifier-to-value map per declared family; the newest cell wins.

    Among cells of equal time the largest value in unsigned byte order wins. Cells of undeclared
    families are dropped. A family with no cell for a key is NULL.
    """
    kept = cells.where(F.col("family").isin(list(families)))
    newest = (kept.groupBy("row_key", "family", "qualifier")
              .agg(F.max(F.struct("ts", "value")).getField("value").alias("value")))
    maps = []
    for fam in families:
        entries = F.collect_list(F.when(F.col("family") == fam, F.struct("qualifier", "value")))
        maps.append(F.when(F.size(entries) > 0, F.map_from_entries(entries)).alias(fam.lower()))
    return newest.groupBy("row_key").agg(*maps)
