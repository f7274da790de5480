"""Publishing a whole set of tables at once.

A build writes its tables into a folder of its own. Readers follow the list of
published builds, to which a build is added when it is complete and checked, so
they see either all of its tables or all of the previous one's.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.streaming.curated import path_exists

PUBLISHED = "number bigint, path string"


def new_build(out_dir: str) -> str:
    """A folder for the tables of one build; nobody reads it until it is published."""
    return os.path.join(out_dir, "builds", uuid.uuid4().hex[:12])


def _last(spark: SparkSession, out_dir: str) -> tuple[int, str | None]:
    log = os.path.join(out_dir, "published")
    if not path_exists(spark, log):
        return 0, None
    last = spark.read.schema(PUBLISHED).parquet(log).agg(F.max(F.struct("number", "path"))).first()[0]
    return (last["number"], last["path"]) if last else (0, None)


def publish(spark: SparkSession, out_dir: str, build: str) -> None:
    """Make `build` the one that readers see. Earlier builds stay where they are."""
    row = [(_last(spark, out_dir)[0] + 1, build)]
    spark.createDataFrame(row, PUBLISHED).coalesce(1).write.mode("append").parquet(os.path.join(out_dir, "published"))


def published_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A table of the last published build."""
    build = _last(spark, out_dir)[1]
    if build is None:
        raise FileNotFoundError(f"nothing is published under {out_dir}")
    return spark.read.parquet(os.path.join(build, name))
