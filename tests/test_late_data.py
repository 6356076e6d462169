"""Facts that land after their artifact, a new analysis version, and tables stored as folders."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from relcat.functions.globs import filter_regex
from relcat.functions.stubs import x86_constant
from relcat.plans.refresh import refresh_catalog
from relcat.sources import listings


def _bag(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in df.collect())


def test_listing_that_is_an_object_is_refused(spark):
    rows = spark.createDataFrame([('{"message": "rate limited"}',), (' [{"tag_name": "v1"}]',), ("[{",)], "body string")
    parsed = rows.select(listings.github_page(F.col("body")).isNotNull()).collect()
    assert [r[0] for r in parsed][:2] == [False, True]


def test_reversed_range_and_16_bit_immediates(spark):
    assert filter_regex("[z-a]*") == "^(?!).*$"
    code = spark.createDataFrame([(bytes.fromhex("66C745F80200B802000000C3"),)], "code binary")
    assert code.select(x86_constant(F.col("code"))).first()[0] == 2
