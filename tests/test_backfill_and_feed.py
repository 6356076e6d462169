"""Late facts, the yearly backfill and the release feed: stopped, repeated and out of order."""

from __future__ import annotations

import json
import os
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from relcat.plans import refresh
from relcat.plans.catalog import CatalogBuild


def bag(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in df.collect())


def linked_snapshot(source, target, *, but=()):
    os.makedirs(target)
    for file in os.listdir(source):
        if file.removesuffix(".parquet") not in but:
            os.symlink(f"{source}/{file}", f"{target}/{file}")
    return target


@pytest.fixture
def few_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 20_000)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_stored_facts_are_read_without_a_shuffle(spark, tmp_path, few_broadcasts):
    build, store = CatalogBuild(spark, str(tmp_path)), refresh.FactStore(spark, str(tmp_path / "facts"))
    seen = []

    def doubled(rows):
        def analyse(some, *_):
            seen.append(some.count())
            return {"doubled": some.select("key", (F.col("id") * 2).alias("twice"))}
        return store.analysed(build, "read", rows, rows.select("key").distinct(), analyse)["doubled"]

    rows = spark.range(5000).select(F.sha2(F.col("id").cast("string"), 256).alias("key"), "id")
    doubled(rows)
    again = doubled(rows)
    assert "hashpartitioning" not in again._jdf.queryExecution().executedPlan().toString()
    assert again.agg(F.count("key"), F.sum("twice")).first() == (5000, 5000 * 4999)
    late = rows.where("id >= 10").withColumn("id", F.when(F.col("id") < 13, -1).otherwise(F.col("id")))  # 10 keys left, 3 changed
    assert doubled(late).agg(F.count("key"), F.sum("twice")).first() == (4990, 5000 * 4999 - 12 * 13 - 6)
    assert seen == [5000, 0, 3]


def response(n, day, body, kind="github", source="github_o_a"):
    text = body if isinstance(body, str) else json.dumps(body)
    return n, "a", source, kind, 1, datetime(2024, 1, day), text


RESPONSES = [
    response(1, 5, [{"tag_name": "v1.0.0"}, {"tag_name": "draft", "draft": True}, {"assets": []}]),
    response(2, 3, [{"tag_name": "go/v1.0.0", "assets": []}, {"tag_name": "nightly"}]),
    response(3, 9, "[{"),
    response(4, 7, {"releases": {"1.0.0": [{"packagetype": "bdist_wheel", "filename": "a.whl"}], "2.0.0": [{"packagetype": "sdist", "filename": "a.tar.gz"}]}},
             "pypi", "pypi_a"),
]
EXPECTED = {("1.0.0", datetime(2024, 1, 3), datetime(2024, 1, 7), ("github_o_a", "pypi_a")),
            ("nightly", datetime(2024, 1, 3), datetime(2024, 1, 3), ("github_o_a",))}
