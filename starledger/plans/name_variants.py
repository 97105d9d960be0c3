"""Customer names that are probably spellings of one name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.functions.text import ascii_lower, tidied
from starledger.operators.selection import shape
from starledger.sources.tables import OrderTables


def without_one(text: str) -> Column:
    """Hashes of a text and of all texts made from it by leaving out one character.

    Two texts that are one edit apart have one of these in common, so that only texts sharing a hash
    need comparing: those that differ in one character agree once it is left out, and those with two
    neighbours swapped agree once one of the two is.
    """
    c = F.col(text)
    shorter = F.transform(F.sequence(F.lit(1), F.length(c)), lambda i: F.xxhash64(
        F.concat(F.substring(c, F.lit(1), i - 1), F.substring(c, i + 1, F.length(c)))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(c)), shorter))


def one_edit_apart(a: str, b: str) -> Column:
    """Whether one character inserted, deleted or replaced, or two neighbours swapped, turn a into b."""
    a, b = F.col(a), F.col(b)
    swapped = F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), lambda i: F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)),
        F.substring(a, i + 2, F.length(a))) == b)
    distance = F.levenshtein(a, b, 2)
    return (distance == 1) | ((distance == 2) & (F.length(a) == F.length(b)) & swapped)


def customer_name_variants(t: OrderTables) -> DataFrame:
    """Pairs of customer names whose forms, without odd white space and case, are equal or one edit apart.

    Different forms are compared once each, whatever number of names share them. Names and their hashes
    grow with the customers, and unpacked they are many times the size of the stored table, by which
    Spark would judge them small enough to broadcast. So every join here merges sorted parts.
    """
    rows = t.customers.where(F.col("customer_name").isNotNull())
    names = rows.select("customer_name").distinct().withColumn("form", ascii_lower(tidied("customer_name"))).where("form is not null")
    hashed = names.select("form").distinct().select("form", F.explode(without_one("form")).alias("hash"))
    one, other = (hashed.select("hash", F.col("form").alias(f"form_{x}")) for x in "ab")
    near = (one.join(other.hint("merge"), "hash").where(F.col("form_a") < F.col("form_b")).select("form_a", "form_b").distinct()
            .where(one_edit_apart("form_a", "form_b")).withColumn("edits", F.lit(1)))
    own = names.groupBy("form").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    forms = near.unionByName(own.select(F.col("form").alias("form_a"), F.col("form").alias("form_b"), F.lit(0).alias("edits")))
    for x in "ab":
        forms = forms.join(names.select(F.col("form").alias(f"form_{x}"), F.col("customer_name").alias(f"is_{x}")).hint("merge"), f"form_{x}")
    pairs = forms.where((F.col("edits") == 1) | (F.col("is_a") < F.col("is_b"))).select(
        F.least("is_a", "is_b").alias("name_a"), F.greatest("is_a", "is_b").alias("name_b"), "edits")
    known = rows.groupBy("customer_name").agg(F.count_distinct("customer_id").alias("customers"), F.collect_set("zip").alias("zips"))
    for x in "ab":
        pairs = pairs.join(known.select(F.col("customer_name").alias(f"name_{x}"), F.col("customers").alias(f"customers_{x}"),
                                        F.col("zips").alias(f"zips_{x}")).hint("merge"), f"name_{x}")
    return shape(pairs.withColumn("shared_zips", F.size(F.array_intersect("zips_a", "zips_b"))),
                 "name_a string, name_b string, edits int, customers_a bigint, customers_b bigint, shared_zips bigint")
