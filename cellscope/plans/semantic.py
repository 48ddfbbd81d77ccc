"""Semantic model of the network quality data: tables, keys, facts, dimensions, metrics.

A query names metrics and dimensions (or their synonyms). The planner here only
resolves names to ``Column`` expressions and picks which tables to join; Catalyst
plans the rest. Metrics of several tables are aggregated per table at that table's
grain and then joined on the dimension values, so no table's rows are repeated by a
join with another (no fan-out).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.functions.columns import decimal_scale, exact_mean


@dataclass(frozen=True)
class Table:
    name: str
    key: tuple[str, ...]
    comment: str
    synonyms: tuple[str, ...] = ()


@dataclass(frozen=True)
class Relationship:
    name: str
    left: str
    right: str
    left_key: tuple[str, ...]
    right_key: tuple[str, ...]


@dataclass(frozen=True)
class Fact:
    table: str
    name: str
    column: str
    comment: str
    synonyms: tuple[str, ...] = ()

    def expr(self) -> Column:
        return F.col(self.column)


@dataclass(frozen=True)
class Dimension:
    table: str
    name: str
    sql: str
    comment: str
    synonyms: tuple[str, ...] = ()

    def expr(self) -> Column:
        return F.expr(self.sql)


_AGGREGATES: dict[str, Callable[[Column], Column]] = {
    "AVG": exact_mean,
    "SUM": F.sum,
    "MAX": F.max,
    "MIN": F.min,
}


@dataclass(frozen=True)
class Metric:
    table: str
    name: str
    aggregate: str
    fact: str
    comment: str
    synonyms: tuple[str, ...] = ()


@dataclass(frozen=True)
class SemanticModel:
    name: str
    tables: tuple[Table, ...]
    relationships: tuple[Relationship, ...]
    facts: tuple[Fact, ...]
    dimensions: tuple[Dimension, ...]
    metrics: tuple[Metric, ...]
    comment: str = ""

    def fact(self, table: str, name: str) -> Fact:
        for f in self.facts:
            if f.table == table and f.name == name:
                return f
        raise KeyError(f"unknown fact {table}.{name}")

    def resolve_metric(self, name: str) -> Metric:
        key = name.lower()
        hits = [m for m in self.metrics if m.name == key or key in m.synonyms]
        if len(hits) != 1:
            raise KeyError(f"metric {name!r} is {'ambiguous' if hits else 'unknown'}")
        return hits[0]

    def resolve_dimension(self, name: str, prefer_table: str | None = None) -> Dimension:
        """A dimension by name or synonym; ``table.name`` qualifies it.

        An unqualified name binds to ``prefer_table`` when that table has it; a name
        left ambiguous after that is an error.
        """
        table, _, bare = name.lower().rpartition(".")
        hits = [d for d in self.dimensions if (d.name == bare or bare in d.synonyms) and (not table or d.table == table)]
        if prefer_table and len(hits) > 1:
            own = [d for d in hits if d.table == prefer_table]
            hits = own or hits
        if len(hits) != 1:
            raise KeyError(f"dimension {name!r} is {'ambiguous' if hits else 'unknown'}")
        return hits[0]

    def dimension_from(self, base: str, name: str) -> Dimension | None:
        """The dimension as rows of ``base`` have it: their own, else a related table's, else None."""
        table, _, bare = name.lower().rpartition(".")
        named = [d for d in self.dimensions if d.name == bare or bare in d.synonyms]
        if not [d for d in named if not table or d.table == table]:
            raise KeyError(f"dimension {name!r} is unknown")
        related = {r.right for r in self.relationships if r.left == base}
        exact = [d for d in named if d.table == table and table in {base, *related}]
        hits = exact or [d for d in named if d.table == base] or [d for d in named if d.table in related]
        if len(hits) > 1:
            raise KeyError(f"dimension {name!r} is ambiguous")
        return hits[0] if hits else None

    def bridge_to(self, table: str, names: Sequence[str]) -> Relationship:
        """The relationship to ``table`` from one whose rows have all the named dimensions."""
        for own in self.relationships:
            if own.right == table and all(self.dimension_from(own.left, name) for name in names):
                return own
        missing = next(name for name in names if self.dimension_from(table, name) is None)
        raise KeyError(f"metrics of {table} have no dimension {missing!r}")

    def relationship(self, left: str, right: str) -> Relationship:
        for r in self.relationships:
            if r.left == left and r.right == right:
                return r
        raise KeyError(f"no relationship from {left} to {right}")


def _metric_column(model: SemanticModel, m: Metric, table: DataFrame | None = None) -> Column:
    fact = model.fact(m.table, m.fact)
    if m.aggregate == "AVG" and table is not None and fact.column in table.columns:
        return exact_mean(fact.expr(), decimal_scale(table, fact.column)).alias(m.name)
    return _AGGREGATES[m.aggregate](fact.expr()).alias(m.name)


def _attach(
    model: SemanticModel, base_table: str, base: DataFrame, tables: Mapping[str, DataFrame], needed: set[str]
) -> DataFrame:
    """Join to ``base`` only the related tables whose dimensions the query uses (many-to-one)."""
    out = base
    for other in sorted(needed - {base_table}):
        rel = model.relationship(base_table, other)
        right = tables[other]
        renamed = right.select(*[F.col(c).alias(f"{other}__{c}") for c in right.columns])
        cond = reduce(
            lambda a, b: a & b,
            [F.col(lk) == F.col(f"{other}__{rk}") for lk, rk in zip(rel.left_key, rel.right_key)],
        )
        out = out.join(renamed, cond, "left")
    return out


def _dimension_column(d: Dimension, base_table: str) -> Column:
    if d.table == base_table:
        return d.expr()
    # A dimension of a joined table reads that table's prefixed columns.
    functions = {"year", "month", "cast", "as", "int"}
    return F.expr(re.sub(r"[a-z_][a-z0-9_]*", lambda m: m[0] if m[0] in functions else f"`{d.table}__{m[0]}`", d.sql))


#: Conditions by dimension name, such as ``{"equipment_status": lambda status: status == "warning"}``.
Filters = Mapping[str, Callable[[Column], Column]]


def _conditions(model: SemanticModel, base_table: str, where: Column | Filters | None) -> tuple[set[str], list[Column]]:
    """The tables that a filter on ``base_table`` needs, and its conditions."""
    if where is None or isinstance(where, Column):
        return set(), [] if where is None else [where]
    found = [(model.dimension_from(base_table, name), test) for name, test in where.items()]
    reached = [(d, test) for d, test in found if d is not None]
    return {d.table for d, _ in reached}, [test(_dimension_column(d, base_table)) for d, test in reached]


def _bridged(
    model: SemanticModel, table: str, tables: Mapping[str, DataFrame], names: Sequence[str], where: Column | Filters | None
) -> DataFrame:
    """Rows of ``table`` beside the dimension values with which another table's rows refer to them.

    Each row comes once for each combination of values, however many rows refer to it. Rows
    that none refers to have no values and are left out.
    """
    own = model.bridge_to(table, names)
    dims = [model.dimension_from(own.left, name) for name in names]
    by_name = None if isinstance(where, Column) else where
    filtered, conditions = _conditions(model, own.left, by_name)
    between = _attach(model, own.left, tables[own.left], tables, filtered | {d.table for d in dims})
    for condition in conditions:
        between = between.filter(condition)
    values = [_dimension_column(d, own.left).alias(f"_dim_{d.name}") for d in dims]
    keys = [F.col(left).alias(f"_key_{right}") for left, right in zip(own.left_key, own.right_key, strict=True)]
    pairs = between.select(*values, *keys).distinct()
    rows = tables[table] if by_name is where else tables[table].filter(where)
    met = reduce(lambda a, b: a & b, [F.col(key) == F.col(f"_key_{key}") for key in own.right_key])
    return pairs.join(rows, met)


def query(
    model: SemanticModel,
    tables: Mapping[str, DataFrame],
    metrics: Sequence[str],
    dimensions: Sequence[str] = (),
    where: Column | Filters | None = None,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate ``metrics`` by ``dimensions``.

    Metrics of one table are computed over that table (plus any many-to-one joins its
    dimensions and filters need). Metrics of several tables are computed per table, each
    with its own dimension of that name or else a related table's, and joined on the
    dimension values with null-safe equality. A table that lacks a dimension takes them all
    from a table that refers to it: rainfall by region is that of the days on which the
    region's areas were measured, and each day counts once in a region.

    ``where`` maps dimension names to conditions. A condition restricts every table that has
    the dimension or is related to one that has it; others, such as a snapshot without
    measured days, count whole. A plain column is a condition on each table's own columns.
    ``extra`` adds aggregate columns (such as a row count) to the first table's part.
    """
    resolved = [model.resolve_metric(m) for m in metrics]
    by_table: dict[str, list[Metric]] = {}
    for m in resolved:
        by_table.setdefault(m.table, []).append(m)

    parts = []
    for table_name, ms in by_table.items():
        dims = [model.dimension_from(table_name, d) for d in dimensions]
        aggs = [_metric_column(model, m, tables[table_name]) for m in ms] + (list(extra) if not parts else [])
        if None in dims:
            frame = _bridged(model, table_name, tables, dimensions, where)
            dims = [model.dimension_from(model.bridge_to(table_name, dimensions).left, d) for d in dimensions]
            parts.append((dims, frame.groupBy(*[F.col(f"_dim_{d.name}").alias(d.name) for d in dims]).agg(*aggs)))
            continue
        filtered, conditions = _conditions(model, table_name, where)
        frame = _attach(model, table_name, tables[table_name], tables, filtered | {d.table for d in dims})
        for condition in conditions:
            frame = frame.filter(condition)
        grouped = frame.groupBy(*[_dimension_column(d, table_name).alias(d.name) for d in dims])
        parts.append((dims, grouped.agg(*aggs)))

    if len(parts) == 1:
        return parts[0][1]
    names = [d.name for d in parts[0][0]]
    out = parts[0][1]
    for _, part in parts[1:]:
        if not names:
            # Both sides are single global-aggregate rows; pair them on a constant key.
            out = out.withColumn("_one", F.lit(1)).join(part.withColumn("_one", F.lit(1)), "_one").drop("_one")
            continue
        cond = reduce(lambda a, b: a & b, [out[n].eqNullSafe(part[n]) for n in names])
        joined = out.join(part, cond, "full_outer")
        out = joined.select(
            *[F.coalesce(out[n], part[n]).alias(n) for n in names],
            *[out[c] for c in out.columns if c not in names],
            *[part[c] for c in part.columns if c not in names],
        )
    return out


def facts(
    model: SemanticModel,
    tables: Mapping[str, DataFrame],
    base_table: str,
    fact_names: Sequence[tuple[str, str]],
    dimensions: Sequence[str],
    where: Column | Filters | None = None,
) -> DataFrame:
    """Row-level named facts of ``base_table`` rows with dimensions and related facts; ``where`` as in ``query``."""
    dims = [model.resolve_dimension(d, prefer_table=base_table) for d in dimensions]
    fs = [model.fact(t, n) for t, n in fact_names]
    filtered, conditions = _conditions(model, base_table, where)
    needed = {d.table for d in dims} | {f.table for f in fs} | filtered
    frame = _attach(model, base_table, tables[base_table], tables, needed)
    for condition in conditions:
        frame = frame.filter(condition)
    cols = [_dimension_column(d, base_table).alias(d.name) for d in dims]
    for f in fs:
        c = F.col(f.column) if f.table == base_table else F.col(f"`{f.table}__{f.column}`")
        cols.append(c.alias(f.name))
    return frame.select(*cols)


def describe(model: SemanticModel, spark: SparkSession, tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """The declaration as rows: kind, table, name, expression, synonyms, comment, data_type.

    With ``tables`` bound, ``data_type`` is the Spark type each fact, dimension and
    metric resolves to on the actual data.
    """
    rows = []
    for t in model.tables:
        rows.append(("table", t.name, t.name, ", ".join(t.key), list(t.synonyms), t.comment))
        rows.append(("primary_key", t.name, f"{t.name}_key", ", ".join(t.key), [], "declared key"))
    for r in model.relationships:
        expr = " AND ".join(f"{r.left}.{a} = {r.right}.{b}" for a, b in zip(r.left_key, r.right_key))
        rows.append(("relationship", r.left, r.name, expr, [], f"many {r.left} rows to one {r.right} row"))
    for f in model.facts:
        rows.append(("fact", f.table, f.name, f.column, list(f.synonyms), f.comment))
    for d in model.dimensions:
        rows.append(("dimension", d.table, d.name, d.sql, list(d.synonyms), d.comment))
    for m in model.metrics:
        rows.append(("metric", m.table, m.name, f"{m.aggregate}({m.fact})", list(m.synonyms), m.comment))
    schema = "kind string, table string, name string, expression string, synonyms array<string>, comment string"
    decl = spark.createDataFrame(rows, schema)
    if tables is None:
        return decl
    types = []
    for f in model.facts:
        types.append(("fact", f.table, f.name, tables[f.table].select(f.expr()).schema[0].dataType.simpleString()))
    for d in model.dimensions:
        types.append(("dimension", d.table, d.name, tables[d.table].select(d.expr()).schema[0].dataType.simpleString()))
    for m in model.metrics:
        dt = tables[m.table].agg(_metric_column(model, m, tables[m.table])).schema[0].dataType.simpleString()
        types.append(("metric", m.table, m.name, dt))
    typed = spark.createDataFrame(types, "kind string, table string, name string, data_type string")
    # Row counts of the bound tables, so the listing shows how much data each declaration covers.
    counts = reduce(
        DataFrame.unionByName,
        [
            tables[t.name].agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
                F.lit("table").alias("kind"), F.lit(t.name).alias("table"), F.lit(t.name).alias("name"), "rows"
            )
            for t in model.tables
        ],
    )
    return (
        decl.join(F.broadcast(typed), ["kind", "table", "name"], "left")
        .join(F.broadcast(counts), ["kind", "table", "name"], "left")
        .select("kind", "table", "name", "expression", "data_type", "synonyms", "comment", "rows")
    )


#: Rows whose keys one task counts; it holds their distinct keys in its memory.
TASK_ROWS = 1_000_000


def duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows beyond the first per key value, as a one-row DataFrame.

    Keys hardly repeat, so counting them before the shuffle would only fill the memory of
    tasks. They are dealt first, into more tasks the more rows there are.
    """
    dealt = df.select(*keys).repartition(max(1, -(-df.count() // TASK_ROWS)), *keys)
    per_key = dealt.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("violations"))


def orphan_rows(df: DataFrame, keys: Sequence[str], ref: DataFrame, ref_keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key has no match in ``ref``, as a one-row DataFrame.

    ``df`` is first reduced to a count per key value (partial aggregation before the
    shuffle), so the anti-join sees one row per distinct key, not every fact row.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    ref_distinct = ref.select(*[F.col(r).alias(k) for r, k in zip(ref_keys, keys)]).distinct()
    missing = per_key.join(ref_distinct, list(keys), "left_anti")
    return missing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations"))


def constraint_report(checks: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Union of named one-row violation counts: constraint, violations."""
    parts = [df.select(F.lit(name).alias("constraint"), "violations") for name, df in checks]
    return reduce(DataFrame.unionByName, parts)
