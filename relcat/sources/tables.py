"""Reading the input tables of one landed snapshot."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from relcat import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with its fixed schema."""
    schema = schemas.INPUTS[name]
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Inputs:
    """The input tables of one snapshot folder, read lazily with fixed schemas."""

    def __init__(self, spark: SparkSession, folder: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self.overrides = dict(overrides or {})

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        return read_table(self.spark, self.folder, name)

    def with_tables(self, **tables: DataFrame) -> "Inputs":
        """The same snapshot with some tables replaced (for example by a streamed copy)."""
        return Inputs(self.spark, self.folder, {**self.overrides, **tables})

    @cached_property
    def driver_registry(self) -> DataFrame:
        return self.table("driver_registry")

    @cached_property
    def api_responses(self) -> DataFrame:
        return self.table("api_responses")

    @cached_property
    def release_sidecars(self) -> DataFrame:
        return self.table("release_sidecars")

    @cached_property
    def artifact_files(self) -> DataFrame:
        return self.table("artifact_files")

    @cached_property
    def archive_members(self) -> DataFrame:
        return self.table("archive_members")

    @cached_property
    def export_symbols(self) -> DataFrame:
        return self.table("export_symbols")

    @cached_property
    def link_entries(self) -> DataFrame:
        return self.table("link_entries")

    @cached_property
    def binary_strings(self) -> DataFrame:
        return self.table("binary_strings")

    @cached_property
    def analysis_cache(self) -> DataFrame:
        return self.table("analysis_cache")

    @cached_property
    def library_sections(self) -> DataFrame:
        return self.table("library_sections")

    @cached_property
    def repo_languages(self) -> DataFrame:
        return self.table("repo_languages")
