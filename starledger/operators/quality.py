"""Table constraints as bulk Spark jobs: keys, references, value lists, lengths, precision.

Parquet tables hold no constraints, so each declared constraint becomes a distributed audit
that returns the offending values (or flags offending rows). Row-level checks of one table
run in a single scan: every check yields a nullable struct, the structs are gathered into
one array, and only the failing entries are exploded and counted. Key checks first count
keys alone (a narrow shuffle with map-side partial counts) and look at whole rows only for
the few keys that repeat.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType

from starledger.sources.schemas import TableContract


def blank_to_null(df: DataFrame) -> DataFrame:
    """Empty strings become NULL (a database stores an empty string as NULL)."""
    return df.select(
        *[
            F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


# --- keys -----------------------------------------------------------------------------


def _any_null(cols: list[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def repeated_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """Key values that occur more than once or have a NULL part, with their row counts."""
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where((F.col("row_count") > 1) | _any_null(key))
    )


def key_violations(df: DataFrame, key: list[str]) -> DataFrame:
    """Per violating key: ``row_count`` rows and ``versions`` distinct whole rows.

    A NULL key part groups with other NULLs. Whole rows are compared only for the
    violating keys, found first from the key columns alone.
    """
    bad = repeated_keys(df, key)
    rows = df.join(bad.select(*key), [df[k].eqNullSafe(bad[k]) for k in key], "left_semi")
    versions = (
        rows.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("versions"))
    )
    return bad.join(versions, [bad[k].eqNullSafe(versions[k]) for k in key]).select(
        *[bad[k] for k in key], "row_count", "versions"
    )


# --- references -----------------------------------------------------------------------


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-NULL values of ``child.column`` with no parent row, and how many child rows carry
    each. Child values are counted before the anti-join, so each distinct value crosses
    the shuffle once per task."""
    counts = (
        child.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    parents = parent.select(F.col(parent_column).alias(column))
    return counts.join(parents, column, "left_anti").withColumnRenamed(column, "missing_id")


# --- value checks ---------------------------------------------------------------------


def outside(column: str, allowed: tuple[str, ...]) -> Column:
    """Non-NULL, non-empty values not in ``allowed``, compared exactly."""
    c = F.col(column)
    return c.isNotNull() & (c != "") & ~c.isin(*allowed)


def over_bytes(column: str, limit: int) -> Column:
    """Strings longer than ``limit`` UTF-8 bytes (not characters)."""
    return F.octet_length(F.col(column)) > limit


def overflows(column: str, precision: int, scale: int) -> Column:
    """Whether a value, rounded half away from zero to ``scale``, needs more than
    ``precision - scale`` integer digits. Extra decimals alone are no violation."""
    c = F.col(column)
    return c.isNotNull() & (F.abs(F.round(c, scale)) >= F.lit(Decimal(10) ** (precision - scale)))


def conform(column: str, precision: int, scale: int) -> Column:
    """The value rounded half away from zero to ``decimal(precision, scale)``, or NULL when
    it does not fit."""
    c = F.col(column)
    return F.when(~overflows(column, precision, scale), F.round(c, scale)).cast(
        DecimalType(precision, scale)
    )


@dataclass(frozen=True)
class ValueCheck:
    """One row-level check: a rule name, the column it reads and the failing condition."""

    rule: str
    column: str
    fails: Column


def domain_checks(contract: TableContract) -> list[ValueCheck]:
    return [ValueCheck(f"domain_{c}", c, outside(c, v)) for c, v in contract.domains.items()]


def length_checks(contract: TableContract) -> list[ValueCheck]:
    return [ValueCheck(f"length_{c}", c, over_bytes(c, n)) for c, n in contract.byte_limits.items()]


def precision_checks(contract: TableContract) -> list[ValueCheck]:
    return [
        ValueCheck(f"precision_{c}", c, overflows(c, p, s))
        for c, (p, s) in contract.precision.items()
    ]


def row_checks(contract: TableContract) -> list[ValueCheck]:
    """Every row-level check a table declares (value lists, byte limits, precision)."""
    return domain_checks(contract) + length_checks(contract) + precision_checks(contract)


def failing_values(
    df: DataFrame, table: str, checks: list[ValueCheck], value_type: str = "string"
) -> DataFrame:
    """(table_name, column_name, value, row_count) of the values failing ``checks``.

    One scan of ``df`` evaluates every check; only failing (column, value) pairs are
    exploded, and they are counted with map-side partial aggregation.
    """
    if not checks:
        return None
    hits = F.array(
        *[
            F.when(
                ch.fails,
                F.struct(F.lit(ch.column).alias("column_name"),
                         F.col(ch.column).cast(value_type).alias("value")),
            )
            for ch in checks
        ]
    )
    return (
        df.select(F.explode(F.filter(hits, lambda h: h.isNotNull())).alias("hit"))
        .groupBy(F.col("hit.column_name").alias("column_name"), F.col("hit.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(table).alias("table_name"), "column_name", "value", "row_count")
    )


def failed_rules(checks: list[ValueCheck]) -> Column:
    """Array of the names of the checks a row fails (empty when it passes all)."""
    if not checks:
        return F.array().cast("array<string>")
    return F.filter(
        F.array(*[F.when(ch.fails, F.lit(ch.rule)) for ch in checks]), lambda r: r.isNotNull()
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    frames = [f for f in frames if f is not None]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
