"""Appending JSON records to a typed table, returning the records it refuses.

Records are parsed as VARIANT, so the JSON type of every field can be checked exactly (a JSON
number is not silently turned into a string). A record is refused when it is not a JSON object,
a field has the wrong JSON type, or a NOT NULL field is missing or null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldstone.operators.constraints import TableSpec
from fieldstone.session import checkpoint_dir
from fieldstone.sources.store import quote

# JSON value types accepted for each column type (as reported by schema_of_variant).
_ACCEPTED = {
    "string": ("STRING",),
    "bigint": ("BIGINT", "INT", "SMALLINT", "TINYINT"),
    "double": ("DOUBLE", "FLOAT", "DECIMAL", "BIGINT", "INT", "SMALLINT", "TINYINT"),
    "boolean": ("BOOLEAN",),
}


def check_records(records: DataFrame, json_col: str, spec: TableSpec) -> DataFrame:
    """Records with their typed columns and ``_reason`` (NULL when the record is accepted)."""
    v = F.try_parse_json(F.col(json_col))
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    reasons = [F.when(~is_object, F.lit("not a JSON object"))]
    values = []
    for c in spec.all_columns:
        field = F.try_variant_get(v, f"$.{c.name}", "variant")
        kind = F.regexp_replace(F.schema_of_variant(field), r"\(.*", "")
        accepted = _ACCEPTED.get(c.value_type, (c.value_type.upper(),))
        present = field.isNotNull() & (kind != "VOID")
        reasons.append(F.when(is_object & present & ~kind.isin(*accepted), F.lit(f"wrong JSON type for {c.name}")))
        if not c.nullable:
            reasons.append(F.when(is_object & ~present, F.lit(f"missing {c.name}")))
        values.append(F.when(present, F.try_variant_get(v, f"$.{c.name}", c.value_type)).alias(c.name))
    reason = F.array_join(F.array_compact(F.array(*reasons)), "; ")
    return records.select(F.col(json_col).alias("_record"), *values,
                          F.when(reason != "", reason).alias("_reason"))


def append_records(spark: SparkSession, records: DataFrame, json_col: str, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Append accepted records to table ``spec.name``; returns (appended rows, refused records)."""
    checkpoint_dir(spark)
    checked = check_records(records, json_col, spec).checkpoint(eager=True)
    accepted = checked.where(F.col("_reason").isNull()).select(*[c.name for c in spec.all_columns])
    refused = checked.where(F.col("_reason").isNotNull()).select(F.col("_record").alias("record"),
                                                                 F.col("_reason").alias("reason"))
    accepted.write.insertInto(quote(spec.name))
    return accepted, refused
