"""Read lake tables as the union of historical data and streaming job output."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cliplake.functions.times import ingest_date_column
from cliplake.operators.combine import union_by_name
from cliplake.sinks.tables import AppendTable
from cliplake.sources.catalog import Catalog
from cliplake.sources.schemas import LAKE_TABLES, TABLES


def get_superseded_messages(spark: SparkSession, job_folder: str) -> AppendTable:
    """Return the table of messages whose output was superseded by a lower ``msg_no``."""
    return AppendTable(spark, f"{job_folder}/replaced", {"msg_no": "bigint"})


def drop_superseded_rows(df: DataFrame, job_folder: str) -> DataFrame:
    """Drop a job's output rows that came from superseded messages."""
    superseded_df = get_superseded_messages(df.sparkSession, job_folder).read()
    return df.join(superseded_df, "msg_no", "anti").selectExpr(*df.columns)


@dataclass(frozen=True)
class UnionCatalog(Catalog):
    """A catalog whose lake tables include the rows that jobs have written to ``job_folders``.

    Historical data is optional for each lake table.
    """

    job_folders: Sequence[str] = ()

    def __getitem__(self, name: str) -> DataFrame:
        if name not in LAKE_TABLES or not self.job_folders:
            return super().__getitem__(name)
        return union_by_name([self.history(name), self.added(name)])

    def whole(self, name: str) -> DataFrame:
        """Read historical data and job output with all columns, including undeclared ones."""
        if name not in LAKE_TABLES or not self.job_folders:
            return super().whole(name)
        history_dfs = [_with_ingest_date(super().whole(name))] if self.has(name) else []
        return union_by_name([*history_dfs, self.added(name, whole=True)])

    def history(self, name: str) -> DataFrame:
        """Read the rows of a lake table that existed before the jobs ran."""
        return (
            _with_ingest_date(super().__getitem__(name))
            if self.has(name)
            else self.added(name).limit(0)
        )

    def added(self, name: str, whole: bool = False) -> DataFrame:
        """Read the rows that jobs appended, including undeclared columns if ``whole`` is set."""

        def read_job_output(job_folder: str) -> DataFrame:
            schema = {**TABLES[name], "ingest_date": "date", "msg_no": "bigint"}
            table = AppendTable(self.spark, f"{job_folder}/{name}", schema)
            if whole:
                table = AppendTable(self.spark, table.path, table.stored_columns())
            return drop_superseded_rows(table.read(), job_folder)

        return union_by_name(map(read_job_output, self.job_folders)).drop(
            "msg_no", "replaces"
        )


def _with_ingest_date(df: DataFrame) -> DataFrame:
    return df if "ingest_date" in df.columns else df.select("*", ingest_date_column())
