"""A small semantic layer: views, joins, dimensions and measures, compiled to DataFrame plans.

An :class:`Explore` starts from a base view and left-joins other views by declared keys. A query
names dimensions, measures and filters; only the views those touch are joined, so Catalyst never
sees a join the request does not need. Columns are addressed as ``view__column``.

Every measure counts each row of its own view once. A join that repeats those rows (towards a view
below the measured one, or one declared many-to-one whose right side repeats its key) would inflate
sums, so it never meets whole rows of the other side: a fanning view that only supplies dimensions
or filters is first cut to its distinct (join key, used columns), and when the fanning view itself
is measured, everything else is cut to distinct (join key, used columns) before the join. Measured
rows are then reduced to one per (dimensions, primary key). Where a fanning view supplies nothing but
the measured values, it is summed per join key first, and those totals are what the join repeats. Each view's aggregate meets the others
on the dimensions with a null-safe full join. No step emits all pairs of a key's rows, so a hot key
costs its distinct dimension values, not a product of its row counts.

Row filters (``always_where``), group filters (``always_having``), required filters with
caller-changeable values (``always_filter``) and a default filter that is waived when the caller
filters certain fields (``default_filter``) complete the model.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEP = "__"


def ref(view: str, column: str) -> str:
    return f"{view}{SEP}{column}"


def _view_of(name: str) -> str:
    return name.split(SEP, 1)[0]


@dataclass
class View:
    name: str
    df: DataFrame
    primary_key: tuple[str, ...]

    def prefixed(self, columns: Iterable[str] | None = None) -> DataFrame:
        cols = self.df.columns if columns is None else [c for c in self.df.columns if c in set(columns)]
        return self.df.select(*[F.col(f"`{c}`").alias(ref(self.name, c)) for c in cols])


@dataclass
class Join:
    view: str
    left_key: str          # a ``view__column`` already present in the explore
    right_key: str         # column of the joined view
    relationship: str = "many_to_one"


@dataclass
class Dimension:
    name: str
    expr: Column
    columns: tuple[str, ...]        # every ``view__column`` that the expression uses


@dataclass
class Condition:
    expr: Column
    columns: tuple[str, ...]        # every ``view__column`` that the expression uses


@dataclass
class Measure:
    name: str
    agg: str                        # sum, count, count_distinct, avg, min, max
    view: str                       # the view whose rows the measure counts
    expr: Column | None = None      # value; None for a row count
    where: Column | None = None     # filtered measure: applies to this measure only
    columns: tuple[str, ...] = ()   # ``view__column`` of other views that value and filter use
    cast: str | None = None


@dataclass
class Explore:
    base: View
    views: dict[str, View]
    joins: list[Join]
    dimensions: dict[str, Dimension] = field(default_factory=dict)
    measures: dict[str, Measure] = field(default_factory=dict)
    always_where: Condition | None = None
    always_having: Measure | None = None
    having_min: float | None = None
    always_filter: dict[str, object] = field(default_factory=dict)
    default_filter: Condition | None = None
    default_filter_unless: tuple[str, ...] = ()
    fanning: set[str] = field(default_factory=set)

    # ---------------------------------------------------------------- structure
    def _join_of(self, view: str) -> Join:
        for j in self.joins:
            if j.view == view:
                return j
        raise KeyError(view)

    def _closure(self, views: Iterable[str]) -> list[str]:
        """Views needed (with the views their join keys come from), in declared join order."""
        needed = set()
        stack = [v for v in views if v != self.base.name]
        while stack:
            v = stack.pop()
            if v in needed:
                continue
            needed.add(v)
            parent = _view_of(self._join_of(v).left_key)
            if parent != self.base.name:
                stack.append(parent)
        return [j.view for j in self.joins if j.view in needed]

    def _is_fanning(self, view: str) -> bool:
        j = self._join_of(view)
        return j.relationship != "many_to_one" or view in self.fanning

    def check_joins(self, views: Iterable[str] | None = None) -> DataFrame:
        """Joins (to ``views``, if given) declared many-to-one whose right side repeats a key: (join, repeated_keys, max_rows)."""
        checked = {j.view for j in self.joins} if views is None else set(self._closure(views))
        spark = self.base.df.sparkSession
        reports = []
        for j in self.joins:
            if j.relationship != "many_to_one" or j.view not in checked:
                continue
            right = self.views[j.view].df
            per_key = right.groupBy(j.right_key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
            reports.append(per_key.agg(F.count(F.lit(1)).alias("repeated_keys"), F.max("_n").alias("max_rows"))
                           .select(F.lit(j.view).alias("join"), "repeated_keys", "max_rows"))
        if not reports:
            return spark.createDataFrame([], "join string, repeated_keys bigint, max_rows bigint")
        out = reports[0]
        for r in reports[1:]:
            out = out.unionByName(r)
        return out.where(F.col("repeated_keys") > 0)

    def mark_fanning(self, views: Iterable[str] | None = None) -> list[str]:
        """Run :meth:`check_joins` and treat every join it reports as fanning. Returns their names."""
        names = [r["join"] for r in self.check_joins(views).collect()]
        self.fanning.update(names)
        return names

    # ---------------------------------------------------------------- row building
    def _rows(self, views: Sequence[str], reduce_to: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
        """Base left-joined to ``views``; a view in ``reduce_to`` is first cut to those distinct columns."""
        df = self.base.prefixed()
        for v in self._closure(views):
            j = self._join_of(v)
            view = self.views[v]
            right = view.prefixed()
            if reduce_to and v in reduce_to:
                cols = sorted(set([ref(v, j.right_key), *reduce_to[v]]))
                right = right.select(*cols).distinct()
            df = df.join(right, df[j.left_key] == right[ref(v, j.right_key)], "left")
        return df

    def _conditions(self, filters: Mapping[str, object]) -> list[Condition]:
        """The caller's filters, with the required ones and those that the caller has not waived."""
        out = [Condition(_predicate(F.col(name), value), (name,)) for name, value in {**self.always_filter, **filters}.items()]
        if self.default_filter is not None and not any(k in self.default_filter_unless for k in filters):
            out.append(self.default_filter)
        if self.always_where is not None:
            out.append(self.always_where)
        return out

    # ---------------------------------------------------------------- queries
    def rows(self, dimensions: Sequence[str] = (), filters: Mapping[str, object] | None = None,
             views: Sequence[str] = ()) -> DataFrame:
        """Joined, filtered rows (for drill-down); only the views named or needed are joined."""
        conditions = self._conditions(filters or {})
        dims = [self.dimensions[d] for d in dimensions]
        df = self._rows(sorted({*views, *_views_used([*conditions, *dims])}))
        return _where(df, conditions).select("*", *[d.expr.alias(d.name) for d in dims])

    def query(self, dimensions: Sequence[str], measures: Sequence[str],
              filters: Mapping[str, object] | None = None) -> DataFrame:
        conditions = self._conditions(filters or {})
        dims = [self.dimensions[d] for d in dimensions]
        wanted = [self.measures[m] for m in measures]
        hidden = [self.always_having] if self.always_having is not None else []
        groups: dict[str, list[Measure]] = {}
        for m in wanted + hidden:
            groups.setdefault(m.view, []).append(m)
        results = [self._measured(view, dims, ms, conditions) for view, ms in groups.items()]

        out = results[0]
        names = [d.name for d in dims]
        for r in results[1:]:
            if names:
                cond = None
                for n in names:
                    c = out[n].eqNullSafe(r[n])
                    cond = c if cond is None else cond & c
                out = out.join(r, cond, "full").select(
                    *[F.coalesce(out[n], r[n]).alias(n) for n in names],
                    *[out[c] for c in out.columns if c not in names],
                    *[r[c] for c in r.columns if c not in names])
            else:
                # Without dimensions every group is a single row: stack them and keep each value.
                out = out.unionByName(r, allowMissingColumns=True)
                out = out.agg(*[F.max(c).alias(c) for c in out.columns])
        if self.always_having is not None:
            out = out.where(F.col(self.always_having.name) > F.lit(self.having_min)).drop(self.always_having.name)
        return out.select(*names, *[m.name for m in wanted])

    def _measured(self, view: str, dims: Sequence[Dimension], ms: Sequence[Measure], conditions: Sequence[Condition]) -> DataFrame:
        """The measures of one view per combination of ``dims``."""
        used = {c for part in (*dims, *conditions, *ms) for c in part.columns}
        needed = ({_view_of(c) for c in used} | {view}) - {self.base.name}
        fanning = [v for v in self._closure(needed) if self._is_fanning(v)]
        reduce_to = {v: [c for c in used if _view_of(c) == v] for v in fanning}
        key = [ref(view, k) for k in self.views[view].primary_key]
        if view not in fanning:
            df = _where(self._rows(sorted(needed), reduce_to), conditions)
            return _aggregate(df, dims, ms, key if fanning or view != self.base.name else None)
        # The fanning view itself is measured: find what reaches it, as distinct values, then join its rows once.
        join = self._join_of(view)
        before = [c for c in conditions if view not in _views_used([c])]
        carried = sorted(c for c in used if _view_of(c) != view)
        others = self._rows(sorted(needed - {view}), {v: cols for v, cols in reduce_to.items() if v != view})
        if len(before) == len(conditions) and view not in _views_used(dims) and all(m.agg in _COMBINED and not m.columns for m in ms):
            return _aggregate_totals(_where(others, before), self.views[view].prefixed(), join.left_key, ref(view, join.right_key), dims, ms)
        reached = _where(others, before).select(F.col(join.left_key).alias("_join_key"), *carried).distinct()
        rows = self.views[view].prefixed()
        joined = reached.join(rows, reached["_join_key"] == rows[ref(view, join.right_key)])
        return _aggregate(_where(joined, [c for c in conditions if c not in before]), dims, ms, key)


def _views_used(parts: Iterable[Dimension | Condition | Measure]) -> set[str]:
    return {_view_of(c) for part in parts for c in part.columns}


def _where(df: DataFrame, conditions: Iterable[Condition]) -> DataFrame:
    for c in conditions:
        df = df.where(c.expr)
    return df


def _predicate(column: Column, value) -> Column:
    if value is None:
        return column.isNull()
    if isinstance(value, (list, tuple, set)):
        return column.isin(list(value))
    if isinstance(value, Column):
        return value
    return column == value


def _measure_value(m: Measure) -> Column:
    value = F.lit(1) if m.expr is None else m.expr
    if m.where is not None:
        value = F.when(m.where, value)
    return value


def _agg_expr(m: Measure, value: Column) -> Column:
    if m.agg == "count":
        out = F.count(value)
    elif m.agg == "sum":
        out = F.sum(value)
    elif m.agg == "count_distinct":
        out = F.count_distinct(value)
    elif m.agg == "avg":
        out = F.avg(value)
    elif m.agg == "min":
        out = F.min(value)
    elif m.agg == "max":
        out = F.max(value)
    else:
        raise ValueError(f"unknown aggregate {m.agg}")
    return (out.cast(m.cast) if m.cast else out).alias(m.name)


def _aggregate(df: DataFrame, dims: Sequence[Dimension], ms: Sequence[Measure], key: Sequence[str] | None) -> DataFrame:
    """Aggregate per ``dims``; with ``key``, each measured row counts once, and rows that no join has found not at all."""
    dim_cols = [d.expr.alias(d.name) for d in dims]
    names = [d.name for d in dims]
    if key is None:
        return df.groupBy(*dim_cols).agg(*[_agg_expr(m, _measure_value(m)) for m in ms])
    found = F.greatest(*[F.col(k).isNotNull() for k in key], F.lit(False))
    values = df.select(*dim_cols, *key, *[F.when(found, _measure_value(m)).alias(f"_v_{m.name}") for m in ms])
    return values.dropDuplicates([*names, *key]).groupBy(*names).agg(*[_agg_expr(m, F.col(f"_v_{m.name}")) for m in ms])


#: How the values of an aggregate per join key combine to that of all keys.
_COMBINED = {"count": F.sum, "sum": F.sum, "min": F.min, "max": F.max}


def _aggregate_totals(others: DataFrame, rows: DataFrame, left_key: str, right_key: str, dims: Sequence[Dimension],
                      ms: Sequence[Measure]) -> DataFrame:
    """The measures of ``rows`` per ``dims`` of ``others``; each join key's rows count once per combination."""
    names = [d.name for d in dims]
    reached = others.select(F.col(left_key).alias("_join_key"), *[d.expr.alias(d.name) for d in dims]).distinct()
    totals = rows.groupBy(right_key).agg(*[_agg_expr(m, _measure_value(m)) for m in ms])
    combined = [_COMBINED[m.agg](m.name) for m in ms]
    return (reached.join(totals, reached["_join_key"] == totals[right_key]).groupBy(*names)
            .agg(*[(c.cast(m.cast) if m.cast else c).alias(m.name) for c, m in zip(combined, ms, strict=True)]))
