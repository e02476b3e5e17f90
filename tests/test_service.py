"""The service jobs against their laws; texts in the tables are invented."""

import random

import pytest
from pyspark.sql import functions as F
from revlens.operators.classify import TextClassifier
from revlens.sources.tables import read_table
from revlens.sources.versions import current_groups, current_table, replace_table, versions


def test_a_version_counts_once_it_is_complete(spark, scratch):
    schema, path = "day INT, v INT", scratch + "/table"
    assert current_table(spark, path, schema).count() == 0
    replace_table(spark.createDataFrame([(1, 1), (2, 1)], schema), path)
    replace_table(spark.createDataFrame([(2, 2), (3, 2)], schema), path)
    # a write that broke off: rows, but no mark of success
    half = spark.createDataFrame([(1, 9)], schema).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    half.parquet(f"{path}/version={versions(spark, path)[-1] + 10}")
    assert sorted(map(tuple, current_table(spark, path, schema).collect())) == [(2, 2), (3, 2)]
    assert sorted(map(tuple, current_groups(spark, path, schema, "day").collect())) == [(1, 1), (2, 2), (3, 2)]


def test_records_are_admitted_by_rules_and_types(spark):
    from revlens.operators.profiling import Rule
    from revlens.plans.admission_jobs import check_records
    schema = spark.createDataFrame([], "house_id BIGINT, living_area BIGINT, fence STRING").schema
    rules = [Rule(7, "living_area > 100", "warning"), Rule(3, "living_area < 0", "critical"), Rule(5, "fence = 'none'", "warning")]
    rows = [(1, 1, 50.0, None), (1, 2, 101.0, "none"), (1, 3, -1.0, None), (1, 4, 7.5, None), (1, 5, None, "none"), (1, 5, None, "none")]
    records = spark.createDataFrame(rows, "file_id BIGINT, Id BIGINT, GrLivArea DOUBLE, Fence STRING")
    got = check_records(records.withColumn("unknown", F.lit("x")), "Id", schema, rules, {"Id": "house_id", "GrLivArea": "living_area"}).collect()
    assert sorted((r.record, r.broken_rules, r.admitted) for r in got) == [
        (1, [], True), (2, [5, 7], True), (3, [3], False), (4, [], False), (5, [5], True), (5, [5], True)]
    assert {r.record: r.row.living_area for r in got} == {1: 50, 2: 101, 3: -1, 4: None, 5: None}
