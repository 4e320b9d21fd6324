"""Reading the study's landed tables.

All tables are Parquet files named ``<name>.parquet`` under one base folder.
Reads are lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from the base folder."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy handles on the tables under one base folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @cached_property
    def adult_records(self) -> DataFrame:
        return self.read("adult_records")

    @cached_property
    def migrated_records(self) -> DataFrame:
        return self.read("migrated_records")

    @cached_property
    def child_records(self) -> DataFrame:
        return self.read("child_records")

    @cached_property
    def parent_records(self) -> DataFrame:
        return self.read("parent_records")

    @cached_property
    def toolbox_scores(self) -> DataFrame:
        return self.read("toolbox_scores")

    @cached_property
    def toolbox_raw(self) -> DataFrame:
        return self.read("toolbox_raw")

    @cached_property
    def penn(self) -> DataFrame:
        return self.read("penn")

    @cached_property
    def ksads(self) -> DataFrame:
        return self.read("ksads")

    @cached_property
    def imaging_sessions(self) -> DataFrame:
        return self.read("imaging_sessions")

    @cached_property
    def aliases(self) -> DataFrame:
        return self.read("aliases")

    @cached_property
    def exclusion_list(self) -> DataFrame:
        return self.read("exclusion_list")

    @cached_property
    def dictionary(self) -> DataFrame:
        return self.read("dictionary")

    @cached_property
    def status_patches(self) -> DataFrame:
        return self.read("status_patches")

    @cached_property
    def teen_records(self) -> DataFrame:
        return self.read("teen_records")

    @cached_property
    def pedigrees(self) -> DataFrame:
        return self.read("pedigrees")
