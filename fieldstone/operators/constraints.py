"""Typed tables with declared keys, NOT NULL and length rules, enforced by the jobs that write them.

Spark's parquet tables accept NULL in NOT NULL columns and have no primary keys, so a
:class:`TableSpec` carries the rules and every write validates the whole batch first:

* :func:`check_columns` finds NOT NULL and length violations in one pass (one array of broken
  rules per row, exploded), measuring length in characters.
* :func:`check_key` finds keys repeated within a batch (an aggregation with partial counts) and
  keys already stored (a semi join against the table).
* :func:`insert` writes nothing unless the batch passes; :func:`import_rows` sets bad rows apart
  and appends the rest.

Check-then-append is safe for one writer per table at a time.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldstone.session import checkpoint_dir
from fieldstone.sources.store import quote, register, version_path

_LENGTH = re.compile(r"^\s*(var)?char\s*\(\s*(\d+)\s*\)\s*$", re.IGNORECASE)


@dataclass
class ColumnSpec:
    name: str
    type: str                 # Spark SQL type, e.g. 'bigint', 'varchar(25)', 'char(2)', 'timestamp'
    nullable: bool = True

    @property
    def max_length(self) -> int | None:
        m = _LENGTH.match(self.type)
        return int(m.group(2)) if m else None

    @property
    def value_type(self) -> str:
        """Type of the values in a DataFrame: CHAR / VARCHAR hold strings."""
        return "string" if self.max_length is not None or self.type.lower().startswith("string") else self.type


@dataclass
class TableSpec:
    name: str
    columns: list[ColumnSpec]
    primary_key: tuple[str, ...] = ()
    space: str = "default"
    added: list[ColumnSpec] = field(default_factory=list)

    @property
    def all_columns(self) -> list[ColumnSpec]:
        return [*self.columns, *self.added]

    def column(self, name: str) -> ColumnSpec:
        for c in self.all_columns:
            if c.name.lower() == name.lower():
                return c
        raise KeyError(name)

    def ddl(self) -> str:
        return ", ".join(f"{quote(c.name)} {c.type}" for c in self.all_columns)


class ConstraintViolation(ValueError):
    """A batch broke a table's rules; nothing was written."""


def create_table(spark: SparkSession, spec: TableSpec) -> str:
    """Create ``spec.name`` with its declared types at a fresh location; returns the location."""
    path = version_path(spark, spec.space, spec.name)
    register(spark, spec.name, path, spec.ddl())
    return path


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast incoming columns to the spec's types; text that does not parse becomes NULL."""
    present = {c.lower(): c for c in df.columns}
    out = []
    for c in spec.all_columns:
        src = present.get(c.name.lower())
        value = F.lit(None) if src is None else F.col(f"`{src}`")
        out.append(value.try_cast(c.value_type).alias(c.name))
    return df.select(*out)


def violation_rules(spec: TableSpec) -> list[tuple[str, str, Column]]:
    """(column, rule, broken?) for every NOT NULL and length rule of the spec."""
    rules = []
    for c in spec.all_columns:
        col = F.col(f"`{c.name}`")
        if not c.nullable:
            rules.append((c.name, "not_null", col.isNull()))
        if c.max_length is not None:
            rules.append((c.name, "max_length", F.coalesce(F.char_length(col) > c.max_length, F.lit(False))))
    return rules


def check_columns(df: DataFrame, spec: TableSpec, keys: Sequence[str] | None = None) -> DataFrame:
    """One row per (keys, column_name, rule) broken; repeated rows report once."""
    keys = list(keys or spec.primary_key)
    rules = violation_rules(spec)
    broken = F.array_compact(F.array(*[
        F.when(cond, F.struct(F.lit(name).alias("column_name"), F.lit(rule).alias("rule")))
        for name, rule, cond in rules]))
    return (df.select(*keys, F.explode(broken).alias("v"))
            .select(*keys, "v.column_name", "v.rule").dropDuplicates())


def check_key(df: DataFrame, keys: Sequence[str], existing: DataFrame | None = None) -> DataFrame:
    """Keys repeated within ``df`` (with their row count) or already present in ``existing``."""
    keys = list(keys)
    repeated = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
                .where(F.col("rows") > 1).withColumn("reason", F.lit("repeated in batch")))
    if existing is None:
        return repeated
    stored = (df.select(*keys).distinct().join(existing.select(*keys), keys, "left_semi")
              .withColumn("rows", F.lit(1).cast("bigint")).withColumn("reason", F.lit("already stored")))
    return repeated.unionByName(stored)


def _full_rows(df: DataFrame, spec: TableSpec, columns: Sequence[str] | None) -> DataFrame:
    """Rows with every table column in order; columns not listed are NULL."""
    names = list(columns) if columns is not None else [c.name for c in spec.all_columns]
    if len(names) != len(df.columns):
        raise ValueError(f"{len(df.columns)} values for {len(names)} columns")
    by_name = dict(zip([n.lower() for n in names], df.columns))
    return df.select(*[
        (F.col(f"`{by_name[c.name.lower()]}`") if c.name.lower() in by_name else F.lit(None))
        .cast(c.value_type).alias(c.name) for c in spec.all_columns])


def insert(spark: SparkSession, spec: TableSpec, rows: DataFrame, columns: Sequence[str] | None = None) -> int:
    """``INSERT INTO spec (columns) rows``, all or nothing.

    Values are matched to ``columns`` by position; omitted columns are NULL. The whole batch is
    checked for NOT NULL, lengths and the key (within the batch and against stored rows) before
    anything is written. Returns the number of rows inserted.
    """
    full = _full_rows(rows, spec, columns)
    problems = check_columns(full, spec, list(spec.primary_key) or None).limit(5).collect() if violation_rules(spec) else []
    if problems:
        raise ConstraintViolation(f"{spec.name}: {[tuple(p) for p in problems]}")
    if spec.primary_key:
        stored = spark.table(quote(spec.name))
        dupes = check_key(full, spec.primary_key, stored).limit(5).collect()
        if dupes:
            raise ConstraintViolation(f"{spec.name}: key {[tuple(d) for d in dupes]}")
    full.write.insertInto(quote(spec.name))
    return full.count()


def import_rows(spark: SparkSession, spec: TableSpec, rows: DataFrame, reject_path: str,
                fault: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Append rows that pass the spec; set the others apart with a reason.

    A row is rejected when it breaks NOT NULL or a length, or when its key repeats with different
    values (in the batch or against stored rows). Identical copies load once, and rows already
    stored are skipped, so rerunning an import after a stop loads no row twice. Column ``fault`` may
    hold a reason for which a row is rejected before these rules. The source is read once.
    Returns (loaded, rejected).
    """
    checkpoint_dir(spark)
    keys = list(spec.primary_key)
    cols = [c.name for c in spec.all_columns]
    faults = F.lit(None).cast("string") if fault is None else F.col(f"`{fault}`")
    full = rows.select(*[F.col(f"`{c.name}`").cast(c.value_type).alias(c.name) for c in spec.all_columns], faults.alias("_fault"))
    rules = violation_rules(spec)
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(f"{rule}:{name}")) for name, rule, cond in rules]))
    checked = (full.withColumn("_reasons", F.when(F.col("_fault").isNotNull(), F.array("_fault")).otherwise(reasons)).drop("_fault")
               .checkpoint(eager=True))
    valid = checked.where(F.size("_reasons") == 0).drop("_reasons")
    distinct_valid = valid.dropDuplicates(cols)
    versions = distinct_valid.groupBy(*keys).agg(F.count(F.lit(1)).alias("_versions"))
    stored = spark.table(quote(spec.name)).select(*cols)
    same_row = [distinct_valid[c].eqNullSafe(stored[c]) for c in cols]
    conflicting = (distinct_valid.join(stored, keys, "left_semi").join(stored, same_row, "left_anti")
                   .select(*keys).withColumn("_stored_conflict", F.lit(True)))
    keyed = (valid.join(versions, keys, "left").join(conflicting.distinct(), keys, "left"))
    key_bad = (F.col("_versions") > 1) | F.coalesce(F.col("_stored_conflict"), F.lit(False))
    rejected = (checked.where(F.size("_reasons") > 0)
                .select(*cols, F.array_join("_reasons", ",").alias("reason"))
                .unionByName(keyed.where(key_bad).select(*cols, F.lit("key repeats with different values").alias("reason"))))
    loadable = keyed.where(~key_bad).select(*cols).dropDuplicates(cols)
    new = loadable.join(stored, cols, "left_anti") if not keys else loadable.join(stored.select(*keys), keys, "left_anti")
    rejected.write.mode("append").parquet(reject_path)
    new.write.insertInto(quote(spec.name))
    return spark.table(quote(spec.name)), spark.read.parquet(reject_path)


def add_column(spark: SparkSession, spec: TableSpec, name: str, dtype: str) -> TableSpec:
    """``ALTER TABLE ... ADD COLUMNS``: a nullable column that reads NULL for existing rows."""
    spark.sql(f"ALTER TABLE {quote(spec.name)} ADD COLUMNS ({quote(name)} {dtype})")
    spec.added.append(ColumnSpec(name, dtype, True))
    return spec
