"""Loads: the coffee tables into a year-partitioned layout, and order lines in arrival batches.

**Coffee load.** The four raw tables are read under their declared schema and written as
given; the facts gain ``fact_year`` and are partitioned by it, so a year filter reads only
that year's folders.

**Incremental order-line load.** Lines arrive in batches, one per calendar day of
``loaded_at``, oldest first. A line is rejected when it fails a row rule of the validated
load (value lists, byte limits, precision, references to accepted parents), or when its
key was accepted in an earlier batch. Within a batch, rows sharing a key are accepted once
if they are all identical and rejected together otherwise.

Every line is decided once and stored with the decision: accepted, or rejected with its rules.
Several days may be decided in one pass (a *unit*) with the same result as one by one: a key is
accepted on the earliest day on which its valid rows are all identical, and every other row of
the key is rejected. So a large backlog needs one pass, not one job per day. Each day has its own
commit marker, written in order after the unit's rows. Readers see committed days only, so a
restart after a stop resumes at the first uncommitted day.

Lines that turn up later for a committed day are found by its number of lines and form a batch
of their own. A line without an arrival time belongs to no day and is rejected.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.operators.parents import partitions_for
from starledger.operators.quality import blank_to_null
from starledger.operators.selection import shape
from starledger.plans.validation import conformed, judged
from starledger.sources.schemas import COFFEE_SCHEMAS, ORDER_CONTRACTS, SCHEMAS
from starledger.sources.tables import CoffeeTables, OrderTables

LINES = ORDER_CONTRACTS["order_lines"]
KEY = list(LINES.key)


# --- coffee ---------------------------------------------------------------------------


def coffee_load(spark: SparkSession, t: CoffeeTables, out_dir: str) -> DataFrame:
    """Write the dimensions unchanged and the facts partitioned by ``fact_year``.

    Nothing is validated, deduplicated or joined. A rerun replaces the outputs. Returns
    the written facts, read back under their declared schema.
    """
    for name in ("states", "area_codes", "coffee_products"):
        getattr(t, name).write.mode("overwrite").parquet(f"{out_dir}/{name}")
    facts = t.coffee_facts.withColumn("fact_year", F.year("fact_date"))
    facts.write.mode("overwrite").partitionBy("fact_year").parquet(f"{out_dir}/coffee_facts")
    return loaded_facts(spark, out_dir)


def loaded_facts(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = T.StructType(COFFEE_SCHEMAS["coffee_facts"].fields
                          + [T.StructField("fact_year", T.IntegerType())])
    facts = spark.read.schema(schema).parquet(f"{out_dir}/coffee_facts")
    return shape(facts, "area_id bigint, product_id bigint, fact_date timestamp_ntz, "
                        "fact_year int, sales decimal(18,2), profit decimal(18,2), "
                        "marketing_cost decimal(18,2), budget_sales decimal(18,2), "
                        "budget_profit decimal(18,2)")


def loaded_coffee(spark: SparkSession, out_dir: str) -> CoffeeTables:
    """The loaded coffee tables, facts with ``fact_year`` for partition pruning."""
    dims = [spark.read.schema(SCHEMAS[n]).parquet(f"{out_dir}/{n}")
            for n in ("states", "area_codes", "coffee_products")]
    return CoffeeTables(*dims, loaded_facts(spark, out_dir))


def validate_coffee(spark: SparkSession, t: CoffeeTables, out_dir: str) -> DataFrame:
    """Store the coffee tables with what keeps a row from the analyses; rows and amounts by rule.

    Areas fail ``no_state``; facts fail ``no_area`` (none that was accepted) or ``no_product``, or
    both. Each table is written once, to ``<out_dir>/<table>``, its rows with their ``rules`` in the
    folders ``accepted=true`` and ``accepted=false``. A rerun replaces them. Returns one row per
    table and failed rule, and one with the rule ``accepted`` for areas and for facts.
    """
    def store(rows: DataFrame, name: str, checks: dict[str, tuple[DataFrame, str]]) -> DataFrame:
        failed = []
        for rule, (parents, key) in checks.items():
            rows = rows.join(parents.select(key).distinct().withColumn(rule, F.lit(False)), key, "left")
            failed.append(F.when(F.col(rule).isNull(), F.lit(rule)))
        rules = F.array_compact(F.array(*failed)) if failed else F.array().cast("array<string>")
        rows = rows.select(*SCHEMAS[name].fieldNames(), rules.alias("rules")).withColumn("accepted", F.size("rules") == 0)
        rows.write.mode("overwrite").partitionBy("accepted").parquet(f"{out_dir}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{out_dir}/{name}")

    states, products = store(t.states, "states", {}), store(t.coffee_products, "coffee_products", {})
    areas = store(t.area_codes, "area_codes", {"no_state": (states, "state_id")})
    facts = store(t.coffee_facts, "coffee_facts", {
        "no_area": (areas.where("accepted"), "area_id"), "no_product": (products, "product_id")})

    def by_rule(rows: DataFrame, name: str, sales: Column, profit: Column) -> DataFrame:
        rule = F.explode(F.when(F.col("accepted"), F.array(F.lit("accepted"))).otherwise(F.col("rules")))
        found = rows.select(rule.alias("rule"), sales.alias("sales"), profit.alias("profit")).unionByName(
            spark.range(1).select(F.lit("accepted").alias("rule")), allowMissingColumns=True)
        none = F.when(F.col("rule") == "accepted", 1).otherwise(0)  # the row added, so that the rule is never absent
        return found.groupBy("rule").agg(
            (F.count(F.lit(1)) - F.max(none)).alias("row_count"), F.sum("sales").alias("sales"),
            F.sum("profit").alias("profit")).withColumn("table_name", F.lit(name))

    nothing = F.lit(None).cast("decimal(18,2)")
    report = by_rule(areas, "area_codes", nothing, nothing).unionByName(
        by_rule(facts, "coffee_facts", F.col("sales"), F.col("profit")))
    return shape(report, "table_name string, rule string, row_count bigint, sales decimal(38,2), profit decimal(38,2)")


# --- order lines in arrival batches ---------------------------------------------------

ACCEPTED_COLUMNS = ("order_id bigint, customer_id bigint, product_id bigint, priority string, "
                    "discount decimal(3,2), ship_mode string, order_date timestamp_ntz, "
                    "ship_date timestamp_ntz, ship_cost decimal(5,2), quantity decimal(12,2), "
                    "sales decimal(8,2), loaded_at timestamp_ntz")


UNKNOWN_DAY = "unknown"
DECIDED = T.StructType(SCHEMAS["order_lines"].fields + [
    T.StructField("rules", T.ArrayType(T.StringType())), T.StructField("accepted", T.BooleanType()),
    T.StructField("copies", T.LongType()), T.StructField("unit", T.IntegerType())])


def arrival_day() -> Column:
    return F.coalesce(F.date_format("loaded_at", "yyyy-MM-dd"), F.lit(UNKNOWN_DAY))


class IncrementalLineLoad:
    """Accept order lines batch by batch under ``root``, against accepted parent tables.

    Layout: ``decided/<unit>`` (each distinct line with its rules, whether it was accepted and
    how many of its copies were rejected), spread by ranges of orders, and a marker file
    ``_commits/<unit>_<day>_<lines>`` per committed day with its number of lines.
    """

    def __init__(self, spark: SparkSession, root: str, parents: OrderTables):
        self.spark, self.root, self.parents = spark, root.rstrip("/"), parents
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _names(self, folder: str) -> list[str]:
        path = self._path(f"{self.root}/{folder}")
        return sorted(s.getPath().getName() for s in self._fs.listStatus(path)) if self._fs.exists(path) else []

    def committed_days(self) -> list[str]:
        """Days with a commit, as often as they were committed."""
        return sorted(name.split("_")[1] for name in self._names("_commits"))

    def decided(self) -> DataFrame:
        """Every decided line of a committed day."""
        markers = self._names("_commits")
        if not markers:
            return self.spark.createDataFrame([], DECIDED)
        paths = [f"{self.root}/decided/{unit}" for unit in sorted({m.split("_")[0] for m in markers})]
        return self.spark.read.schema(DECIDED).parquet(*paths).where(
            F.concat_ws("_", "unit", arrival_day()).isin([m.rpartition("_")[0] for m in markers]))

    def accepted(self) -> DataFrame:
        """Every accepted line, its numbers rounded to the declared scale."""
        columns = SCHEMAS["order_lines"].fieldNames()
        return shape(conformed(self.decided().where("accepted").select(*columns), LINES), ACCEPTED_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Every rejected line with the rules it failed; identical rejected rows are one row
        with their number of ``copies``."""
        return self.decided().where("copies > 0").drop("accepted", "unit")

    def pending_days(self, lines: DataFrame) -> list[str]:
        """Days with more lines than were decided, oldest first."""
        done = Counter()
        for marker in self._names("_commits"):
            _, day, decided = marker.split("_")
            done[day] += int(decided)
        found = lines.groupBy(arrival_day().alias("day")).agg(F.count(F.lit(1)).alias("lines")).collect()
        return sorted(row["day"] for row in found if row["lines"] > done[row["day"]])

    def run(self, lines: DataFrame, days_per_unit: int | None = None) -> DataFrame:
        """Decide and commit every pending day, ``days_per_unit`` days in a pass (all at once
        when None). Returns the accepted lines."""
        days = self.pending_days(lines)
        size = days_per_unit or max(len(days), 1)
        for start in range(0, len(days), size):
            unit = self._decide_unit(lines, days[start:start + size])
            decided = self.spark.read.schema(DECIDED).parquet(f"{self.root}/decided/{unit}").groupBy(arrival_day().alias("day")).agg(
                F.sum(F.col("copies") + F.col("accepted").cast("long")).alias("lines")).collect()
            for day, count in sorted(map(tuple, decided)):
                self._commit(unit, day, count)
        return self.accepted()

    def _commit(self, unit: int, day: str, lines: int) -> None:
        self._fs.create(self._path(f"{self.root}/_commits/{unit}_{day}_{lines}"), False).close()

    def _decide_unit(self, lines: DataFrame, days: list[str]) -> int:
        """Decide the lines of some days that were not decided before; the unit they are in."""
        dated = [d for d in days if d != UNKNOWN_DAY]
        within = F.col("loaded_at").isNull()
        if dated:  # a range that reaches the scan
            within |= (F.col("loaded_at") >= F.lit(dated[0]).cast("timestamp_ntz")) & (
                F.col("loaded_at") < F.lit(dated[-1]).cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY"))
        rows = blank_to_null(lines.where(within & arrival_day().isin(days)))
        if set(days) & set(self.committed_days()):
            rows = self._new_rows(rows, self.decided().where(arrival_day().isin(days)))
        n = partitions_for(rows, rows.count())
        rows = judged(rows, LINES, self._parent_frames(), with_key_rule=False).withColumn(
            "rules", F.when(F.col("loaded_at").isNotNull(), F.col("rules"))
            .otherwise(F.concat("rules", F.array(F.lit("no_arrival_time")))))
        unit = max(map(int, self._names("decided")), default=0) + 1
        (self._decide(rows.repartition(n, *KEY)).withColumn("unit", F.lit(unit)).repartitionByRange(n, "order_id").sortWithinPartitions("order_id")
         .write.parquet(f"{self.root}/decided/{unit}"))
        return unit

    @staticmethod
    def _new_rows(rows: DataFrame, decided: DataFrame) -> DataFrame:
        """Rows beyond the copies of them that were decided."""
        columns = SCHEMAS["order_lines"].fieldNames()
        known = decided.select(*columns, (-F.col("copies") - F.col("accepted").cast("long")).alias("n"))
        return (rows.select(*columns, F.lit(1).cast("long").alias("n")).unionByName(known)
                .groupBy(*columns).agg(F.sum("n").alias("n")).where("n > 0")
                .withColumn("n", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n")))).drop("n"))

    def _parent_frames(self) -> dict[str, DataFrame]:
        return {n: getattr(self.parents, n) for n in ("order_headers", "customers", "products")}

    def _decide(self, rows: DataFrame) -> DataFrame:
        """One row per distinct (line, rules, day), with ``accepted`` (it is the accepted
        line of its key) and ``copies`` (how many of its copies are rejected).

        Identical copies are counted, never numbered, so a key with a huge number of
        copies is one counted row and no task ever holds all of them. ``rules`` of a
        rejected row name the failed row rules, or why its key was refused.
        """
        columns = SCHEMAS["order_lines"].fieldNames()
        distinct = rows.groupBy(*columns, "rules").agg(F.count(F.lit(1)).alias("_copies")) \
            .withColumn("_day", F.to_date("loaded_at"))
        prior = self.decided().where("accepted")
        if self._names("_commits"):  # of the lines accepted so far, only the orders that these rows touch
            first, last = rows.agg(F.min("order_id"), F.max("order_id")).first()
            prior = prior.where(F.col("order_id").between(first, last))
        prior = prior.select(*KEY).distinct().withColumn("_prior", F.lit(True))
        fresh = distinct.where(F.size("rules") == 0).join(prior, KEY, "left_anti")
        winner = (
            fresh.groupBy(*KEY, "_day").agg(F.count(F.lit(1)).alias("_versions"))
            .where(F.col("_versions") == 1)
            .groupBy(*KEY).agg(F.min("_day").alias("_win_day"))
        )
        flagged = distinct.join(prior, KEY, "left").join(winner, KEY, "left")
        valid = F.size("rules") == 0
        accepted = valid & F.col("_prior").isNull() & F.coalesce(
            F.col("_day") == F.col("_win_day"), F.lit(False))
        reason = (
            F.when(F.col("_prior").isNotNull(), F.lit("key_accepted_earlier"))
            .when(F.col("_win_day").isNull() | (F.col("_day") < F.col("_win_day")),
                  F.lit("key_conflict"))
            .when(F.col("_day") > F.col("_win_day"), F.lit("key_accepted_earlier"))
            .otherwise(F.lit("key_repeated"))
        )
        return flagged.select(
            *columns,
            F.when(valid, F.array(reason)).otherwise(F.col("rules")).alias("rules"),
            accepted.alias("accepted"),
            (F.col("_copies") - F.when(accepted, 1).otherwise(0)).alias("copies"),
        )
