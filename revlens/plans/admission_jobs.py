"""Checking delivered records before they enter the tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revlens.operators import profiling as prof
from revlens.plans.house_jobs import DELIVERED_NAMES
from revlens.plans.ingest_jobs import parse_house_files, parse_review_files
from revlens.session import fresh_dir
from revlens.sources.tables import columns_like, matching_columns, read_table


def check_records(records: DataFrame, number: str, schema: StructType, rules: list[prof.Rule],
                  names: dict[str, str] | None = None) -> DataFrame:
    """One row per record (file_id, record, row, broken_rules, admitted): ``row`` is the record in the
    columns of its table; it is admitted if it breaks no critical rule and all its values fit
    their columns.  ``number`` is the column that numbers a file's records; no row depends on others."""
    given = matching_columns(records, schema, names)
    typed = records.select("file_id", F.col(number).cast("long").alias("record"), F.struct(*columns_like(records, schema, names)).alias("row"),
                           F.struct(*[F.col(source).isNotNull().alias(name) for name, source in given.items()]).alias("given"))
    fits = reduce(lambda a, b: a & b, [~F.col(f"given.{name}") | F.col(f"row.{name}").isNotNull() for name in given])
    # The rules name the table's own columns.
    tested = typed.select(F.struct("file_id", "record", "row", fits.alias("fits")).alias("_record"), "row.*")
    sound = F.size(prof.broken_rules(rules, "critical")) == 0
    return tested.select("_record.file_id", "_record.record", "_record.row", prof.broken_rules(rules).alias("broken_rules"),
                         (F.col("_record.fits") & sound).alias("admitted"))


def admit_delivered_records(spark: SparkSession, base: str) -> DataFrame:
    """Test every delivered review and house record with the stored rules of its table.  Admitted
    records are written in the columns of their table, the others to quarantine with the rules
    that they break; one result row per record."""
    stored_rules, out = read_table(spark, base, "quality_rules"), fresh_dir(spark, "admission")
    delivered = {
        "reviews": (parse_review_files(spark, base), {}, "record_no"),
        "houses": (parse_house_files(spark, base), DELIVERED_NAMES, "Id"),
    }
    results = []
    for table, (records, names, number) in delivered.items():
        if number not in records.columns:  # no file of this kind was delivered
            continue
        checked = check_records(records, number, read_table(spark, base, table).schema, prof.rules_for(stored_rules, table), names)
        checked.write.parquet(f"{out}/checked/{table}")
        checked = spark.read.parquet(f"{out}/checked/{table}")
        checked.where("admitted").select("row.*").write.parquet(f"{out}/admitted/{table}")
        checked.where("not admitted").select("file_id", "record", "row.*", "broken_rules").write.parquet(f"{out}/quarantine/{table}")
        results.append(checked.select(F.lit(table).alias("target_table"), "file_id", "record", "broken_rules", "admitted"))
    return reduce(DataFrame.unionByName, results) if results else spark.createDataFrame(
        [], "target_table STRING, file_id BIGINT, record BIGINT, broken_rules ARRAY<BIGINT>, admitted BOOLEAN")
