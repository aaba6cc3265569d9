"""The history of specimen records over successive exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import operators as O
from ..sources import read_table

SPECIMEN = ["collection", "catalogNumber"]


def record_versions(lines: DataFrame, specimen: list[str], at: str, line: str) -> DataFrame:
    """Versions of each specimen's record: ``version``, ``valid_from``, ``valid_to``, ``changed``.

    Lines count in the order of ``at``, then ``line``, so a late one takes its own
    place. A line starts a version if any other column differs from the specimen's
    line before it; null and '' are the same. ``changed`` names these columns in the
    table's order, and is '' for version 1. ``valid_to`` of the last version is null.

    Only the values that tell versions apart are sorted, and lines without a change
    are gone before versions are numbered, so a specimen that is exported again and
    again costs no more than its lines.
    """
    order = Window.partitionBy(*specimen).orderBy(at, line)
    compared = [c for c in lines.columns if c not in (at, line, *specimen)]
    values = F.array(*(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in compared))
    names = F.array(*map(F.lit, compared))
    followed = lines.select(*specimen, at, line, values.alias("values")).withColumn("before", F.lag("values").over(order))
    changed = F.filter(names, lambda name, i: F.get("values", i) != F.get("before", i))
    starts = followed.where("before is null or values <> before").select(
        *specimen, at, line, F.when(F.col("before").isNull(), "").otherwise(F.array_join(changed, ",")).alias("changed")
    )
    return starts.select(
        *specimen, F.row_number().over(order).cast("long").alias("version"),
        F.col(at).alias("valid_from"), F.lead(at).over(order).alias("valid_to"), "changed",
    )


def specimen_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each zoology specimen's record, with the time it held and what changed."""
    lines = O.drop_empty_rows(O.clean_whitespace(read_table(spark, folder, "zoo_export")), "catalogNumber")
    return record_versions(lines, SPECIMEN, "exported_at", "line_no")
