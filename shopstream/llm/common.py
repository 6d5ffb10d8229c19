"""Helpers that several text operators share."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.session import scratch_path, table_path

TOKENIZER_DIR = "TOKENIZER_DIR"
ROW = "_row"  # column that tells rows apart where ids repeat or are missing


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, which defaults to the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR], name)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    This cuts the lineage at data that every executor can reach, so a lost executor costs only its
    own tasks, and lets several later steps read the rows without computing them again.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Tables of one run in the shared scratch folder, deleted as soon as nothing reads them any more."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.job, self.paths = spark, job, {}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written and read back, as ``stage`` does."""
        self.paths[name] = path = scratch_path(self.spark, f"{self.job}-{name}")
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables that this run wrote and that no result depends on."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        for name in names:
            path = hadoop.Path(self.paths.pop(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a key of its own for each row. The keys last only as long as the rows are not computed again."""
    return docs.withColumn(ROW, F.monotonically_increasing_id())


def apart_from(docs: DataFrame, used: list[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work`` on ``docs`` with all columns but the ``used`` ones renamed, so that no name of theirs can clash."""
    names = [c if c in used else f"_{i}" for i, c in enumerate(docs.columns)]
    return work(docs.toDF(*names)).select(*names).toDF(*docs.columns)


def utf8(column: str) -> Column:
    """A text column as UTF-8 bytes, null as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))
