"""Saved house-price models and delivered houses."""

import pytest
from pyspark.sql import functions as F
from revlens.sources.tables import columns_like


def test_columns_match_by_name_and_type(spark):
    rows = spark.createDataFrame([("7", "x", 3)], "`Living_Area` STRING, YRSOLD STRING, extra INT")
    schema = spark.createDataFrame([], "living_area BIGINT, sale_year BIGINT, fence STRING").schema
    found = rows.select(columns_like(rows, schema, {"YrSold": "sale_year"}))
    assert found.schema.simpleString() == schema.simpleString() and tuple(found.first()) == (7, None, None)
