"""Bulk loaders: line-delimited JSON and CSV into stored tables, with rejected lines kept apart.

JSON is read with a declared schema, never an inferred one. A line that is not one JSON object, or
holds a value that does not fit its declared type, lands in the reject set with its file name instead
of failing the load. Stored rows and rejects are two partitions of one Parquet copy, so the source is
parsed once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldstone.functions.strict_json import StrictJson
from fieldstone.sources.store import quote, register, replace_table, version_path

CORRUPT = "_corrupt_record"


@dataclass
class LoadResult:
    table: str
    rows: DataFrame       # the stored table
    rejects: DataFrame    # rejected lines: file, line, reason
    rows_read: int
    rows_written: int
    rows_rejected: int


def load_json(spark: SparkSession, path: str, table: str, schema: str | T.StructType, space: str = "default") -> LoadResult:
    """Load line-delimited JSON at ``path`` into table ``table`` with the declared ``schema``.

    Field names match in any case, omitted fields are NULL and blank lines are skipped. Fails when the
    source cannot be read. Repeated lines are all kept.
    """
    schema = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    reader = StrictJson(schema)
    lines = (spark.read.text(path).where(F.col("value").rlike(r"\S"))
             .select("value", F.input_file_name().alias("_file"), reader.parse(F.col("value")).alias("_raw")))
    fits, value = reader.fits(F.col("_raw")), reader.value(F.col("_raw"))
    parsed = lines.select((~fits).alias("_rejected"), F.when(fits, value).alias("_row"),
                          F.when(~fits, F.struct(F.col("_file").alias("file"), F.col("value").alias("line"))).alias("_reject"))
    stored = version_path(spark, space, table)
    (parsed.select("_rejected", *[F.col("_row")[f.name].alias(f.name) for f in schema.fields], "_reject")
     .write.mode("errorifexists").partitionBy("_rejected").parquet(stored))
    register(spark, table, f"{stored}/_rejected=false", ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields))
    rows = spark.table(quote(table))
    rejects = (spark.read.schema("_reject struct<file:string,line:string>, _rejected boolean").parquet(stored).where("_rejected")
               .select("_reject.file", "_reject.line", F.lit("not a JSON object of the declared types").alias("reason")))
    written, rejected = rows.count(), rejects.count()
    return LoadResult(table, rows, rejects, written + rejected, written, rejected)


def load_report(results: list[LoadResult]) -> DataFrame:
    """One row per source: table, rows_read, rows_written, rows_rejected."""
    spark = results[0].rows.sparkSession
    return spark.createDataFrame([(r.table, r.rows_read, r.rows_written, r.rows_rejected) for r in results],
                                 "table string, rows_read bigint, rows_written bigint, rows_rejected bigint")


def infer_csv_schema(spark: SparkSession, path: str, header: bool = True, line_breaks: bool = False) -> T.StructType:
    """Infer CSV column types: whole numbers become bigint, numbers with a fraction double, all else string."""
    inferred = (spark.read.option("header", header).option("inferSchema", True).option("multiLine", line_breaks)
                .option("escape", '"').option("mode", "PERMISSIVE").csv(path).schema)
    fields = []
    for f in inferred.fields:
        if isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            dtype = T.LongType()
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            dtype = T.DoubleType()
        elif isinstance(f.dataType, T.DecimalType):
            dtype = T.LongType() if f.dataType.scale == 0 and f.dataType.precision <= 18 else T.StringType()
        else:
            dtype = T.StringType()
        fields.append(T.StructField(f.name, dtype, True))
    return T.StructType(fields)


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType, header: bool = True, line_breaks: bool = False) -> DataFrame:
    """RFC 4180 CSV: quoted fields may hold commas and doubled quotes; an empty field is NULL.

    With ``line_breaks`` quoted fields may also hold line breaks; each file is then read by one task.
    A column ``_corrupt_record`` in ``schema`` gets the text of rows with too many or too few fields.
    """
    return (spark.read.schema(schema).option("header", header).option("multiLine", line_breaks).option("escape", '"')
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT).csv(path))


def load_csv(spark: SparkSession, path: str, table: str, header: bool = True, space: str = "default",
             line_breaks: bool = False) -> DataFrame:
    """Load a CSV file with a header row into ``table``, inferring column types; returns stored rows."""
    schema = infer_csv_schema(spark, path, header, line_breaks)
    return replace_table(spark, read_csv(spark, path, schema, header, line_breaks), table, space)
