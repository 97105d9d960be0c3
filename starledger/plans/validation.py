"""Loading the raw order tables under their declared contracts.

Each table is read under its declared schema, empty strings become NULL, and every row is
judged against the rules its table declares:

* ``key``               the primary key has a NULL part or repeats (every row of it fails)
* ``domain_<column>``   a value outside its allowed list
* ``length_<column>``   a string over its byte limit
* ``precision_<column>`` a number over its declared precision
* ``orphan_<column>``   a non-NULL reference with no *accepted* parent row

Parents are judged before children (managers, products, order headers, then customers,
then order lines), so a rejected parent rejects its children. Every row is written once, with
the rules it fails, to the folder ``accepted=true`` or ``accepted=false`` of its table; accepted
rows have their numbers rounded to the declared scale. Each table is written before its children
read it, which also cuts the lineage: children start from the stored parents, not from a
recomputation.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.operators import parents as large
from starledger.operators.parents import partitions_for, split_doubtful, with_parents
from starledger.operators.quality import (
    blank_to_null,
    conform,
    failed_rules,
    row_checks,
    union_all,
)
from starledger.operators.selection import shape
from starledger.sources.schemas import ORDER_CONTRACTS, SCHEMAS, VALIDATION_ORDER, TableContract
from starledger.sources.tables import OrderTables


def judged(df: DataFrame, contract: TableContract, parents: dict[str, DataFrame],
           with_key_rule: bool = True) -> DataFrame:
    """``df`` (blanks already NULL) with a ``rules`` array of every rule each row fails.

    Of a large table, only rows whose key or references may fail are shuffled whole; the others
    stay where they are.
    """
    key = list(contract.key) if with_key_rule else []
    # Accepted parents are unique on their key, so joining them never multiplies rows.
    known = {column: parents[parent].select(F.col(parent_column).alias(column))
             for column, (parent, parent_column) in contract.references.items()}
    total, sound = df.count(), None
    n, doubtful, of_row = partitions_for(df, total), df, failed_rules(row_checks(contract))
    if total > large.SMALL_ROWS:
        doubtful, sound = split_doubtful(df, key, known, n)
        sound = sound.select("*", of_row.alias("rules"))
    failed = _with_failed(doubtful, key, known, n).select(*df.columns, F.concat("_failed", of_row).alias("rules"))
    return union_all([failed, sound])


def _with_failed(df: DataFrame, key: list[str], known: dict[str, DataFrame], n: int) -> DataFrame:
    """``df`` with an array ``_failed`` of the key and reference rules that each row fails.

    Keys and references are judged on their own columns, once per distinct combination. The whole
    rows are shuffled once, to meet the combinations that fail.
    """
    ids = list(dict.fromkeys([*key, *known]))
    found = df.select(*ids).repartition(n, *(key or ids)).groupBy(*ids).agg(F.count(F.lit(1)).alias("_rows"))
    rules: list[Column] = []
    if key:
        found = found.withColumn("_rows", F.sum("_rows").over(Window.partitionBy(*key)))
        null_key = F.lit(False)
        for k in key:
            null_key = null_key | F.col(k).isNull()
        rules.append(F.when(null_key | (F.col("_rows") > 1), F.lit("key")))
    for column, values in known.items():
        flag = f"_has_{column}"
        found = with_parents(found, values.withColumn(flag, F.lit(True)), column, df, "left")
        rules.append(F.when(F.col(column).isNotNull() & F.col(flag).isNull(),
                            F.lit(f"orphan_{column}")))
    of_row = F.struct(*ids).alias("_ids")  # structs are equal where both have a NULL
    failing = found.select(of_row, F.array_compact(F.array(*rules)).alias("_failed")).where(F.size("_failed") > 0)
    rows = df.select("*", of_row).repartition(n, "_ids").join(failing.repartition(n, "_ids").hint("merge"), "_ids", "left")
    return rows.select(*df.columns, F.coalesce("_failed", F.array().cast("array<string>")).alias("_failed"))


def conformed(df: DataFrame, contract: TableContract) -> DataFrame:
    """Decimal numbers rounded half away from zero to their declared precision and scale
    (integral ones, such as ``zip``, already are)."""
    def number(c: str) -> Column:
        p, s = contract.precision[c]
        return conform(c, p, s).alias(c) if s > 0 else F.col(c)

    return df.select(*[number(c) if c in contract.precision else F.col(c) for c in df.columns])


def judged_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """One table of a validation run: all its rows, their ``rules``, and whether each is ``accepted``."""
    schema = SCHEMAS[name].fieldNames()
    typed = T.StructType([*SCHEMAS[name].fields, T.StructField("rules", T.ArrayType(T.StringType())),
                          T.StructField("accepted", T.BooleanType())])
    return spark.read.schema(typed).parquet(f"{out_dir}/{name}").select(*schema, "rules", "accepted")


def accepted_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The accepted rows of one table, under its declared types."""
    rows = judged_table(spark, out_dir, name).where("accepted").drop("rules", "accepted")
    return conformed(rows, ORDER_CONTRACTS[name])


def rejected_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The rejected rows of one table with every rule they fail."""
    return judged_table(spark, out_dir, name).where("not accepted").drop("accepted")


VALIDATION_LEVELS = (("managers", "products", "order_headers"), ("customers",), ("order_lines",))


def validate_orders(spark: SparkSession, t: OrderTables, out_dir: str,
                    tables: tuple[str, ...] = VALIDATION_ORDER) -> DataFrame:
    """Judge and write the five order tables; return per-rule violation counts.

    Writes ``<out_dir>/<table>``, which a rerun replaces; ``accepted_table`` and ``rejected_table``
    read it. Returns (table_name, rule, violations) with one row per rule that fails at least once,
    plus ``accepted`` per table.
    """
    accepted: dict[str, DataFrame] = {}

    def load(name: str) -> None:
        contract = ORDER_CONTRACTS[name]
        rows = judged(blank_to_null(getattr(t, name)), contract, accepted)
        passes = F.size("rules") == 0
        rounded = {c: F.when(passes, F.round(c, scale)).otherwise(F.col(c)).cast(SCHEMAS[name][c].dataType)
                   for c, (_, scale) in contract.precision.items() if scale > 0}
        rows.withColumns({**rounded, "accepted": passes}).write.mode("overwrite").partitionBy("accepted").parquet(
            f"{out_dir}/{name}")
        accepted[name] = accepted_table(spark, out_dir, name)

    # Tables of one level reference only earlier levels, so each level runs concurrently.
    for level in VALIDATION_LEVELS:
        steps = [n for n in level if n in tables]
        with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
            for future in [pool.submit(load, n) for n in steps]:
                future.result()
    return rule_counts(spark, out_dir, tables)


def rule_counts(spark: SparkSession, out_dir: str,
                tables: tuple[str, ...] = VALIDATION_ORDER) -> DataFrame:
    """Per (table_name, rule) violation counts of a validation run, plus ``accepted``."""
    frames = []
    for name in (n for n in VALIDATION_ORDER if n in tables):
        rows = judged_table(spark, out_dir, name)
        rejected, accepted = rows.where("not accepted"), rows.where("accepted")
        frames.append(
            rejected.select(F.explode("rules").alias("rule"))
            .groupBy("rule")
            .agg(F.count(F.lit(1)).alias("violations"))
            .select(F.lit(name).alias("table_name"), "rule", "violations")
        )
        frames.append(accepted.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(name).alias("table_name"), F.lit("accepted").alias("rule"), "violations"
        ))
    return shape(union_all(frames), "table_name string, rule string, violations bigint")


def accepted_tables(spark: SparkSession, out_dir: str,
                    tables: tuple[str, ...] = VALIDATION_ORDER) -> OrderTables:
    """The accepted tables of a validation run, as ``OrderTables`` (tables not validated
    in that run are left empty)."""
    frames = {}
    for n in ("managers", "products", "customers", "order_headers", "order_lines"):
        frames[n] = (accepted_table(spark, out_dir, n) if n in tables
                     else spark.createDataFrame([], SCHEMAS[n]))
    return OrderTables(**frames)
