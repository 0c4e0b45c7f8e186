"""Lookups with common ids, and groups of linked ids, against plain versions."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from factloom.operators.components import linked_groups
from factloom.operators.lookup import common_ids, spread_join
from factloom.plans.customer_master import master_links
from factloom.sources.tables import staging


@pytest.mark.parametrize("how", ["left", "inner"])
def test_spread_join_equals_plain_join(spark, how):
    rows = spark.createDataFrame([(7 if n % 3 else n % 40, n) for n in range(3000)] + [(None, 1)] * 50, "id int, n int")
    lookup = spark.createDataFrame([(7, "common"), (3, "c"), (3, "twice"), (None, "never"), (500, "unused")], "id int, name string")
    assert 7 in common_ids(rows, "id") and None not in common_ids(rows, "id")
    expected = Counter(tuple(r) for r in rows.join(lookup, "id", how).collect())
    assert Counter(tuple(r) for r in spread_join(rows, lookup, "id", how).collect()) == expected
    assert Counter(tuple(r) for r in spread_join(rows, lookup, "id", how, common=[]).collect()) == expected


def test_common_ids_are_spread_over_partitions(spark):
    rows = spark.range(20000).select(F.lit(7).alias("id"), F.col("id").alias("n"))
    lookup = spark.createDataFrame([(7, "common")], "id int, name string").hint("shuffle_hash")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = spread_join(rows, lookup, "id").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(sizes) >= 6 and max(r["count"] for r in sizes) < 8000


def test_groups_of_long_chains_and_stars(spark):
    rng = random.Random(1)
    ids = rng.sample(range(10_000), 400)
    links = list(zip(ids[:150], ids[1:150])) + [(ids[200], n) for n in ids[201:260]] + [(ids[300], ids[301]), (ids[301], ids[300]), (ids[302], ids[302])]
    rng.shuffle(links)
    expected = {}
    for members in (ids[:150], ids[200:260], ids[300:302]):
        expected |= {n: min(members) for n in members if n != min(members)}
    with staging(spark) as area:
        found = linked_groups(spark.createDataFrame(links, "a long, b long"), area).collect()
    assert len(found) == len(expected) and {r["id"]: r["least_id"] for r in found} == expected


def test_registrations_are_linked_by_document_or_email(spark):
    # Made-up registrations.
    rows = [
        (1, "111.222", "x@example.org"), (2, "111222", None), (3, "9", " X@Example.org "), (4, "000", " "), (5, "0-0-0", ""), (6, None, None), (7, "", "y@example.org"),
    ]
    links = master_links(spark.createDataFrame(rows, "customer_id long, customer_doc string, email string")).where("a != b").collect()
    assert {tuple(r) for r in links} == {(2, 1), (3, 1)}
