"""Streaming ingestion of CSV export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from wardcast import hospital
from wardcast.plans.cohort import is_readmitted
from wardcast.plans.ingest import header_problem
from wardcast.sources import exports
from wardcast.streaming.job import StreamJob


class ExportIngest(StreamJob):
    """Parses valid lines, quarantines invalid ones with a reason, and records every line's status.

    The encounter and quarantine tables are the ``status=loaded`` and ``status=rejected``
    partitions of a single exactly-once file sink. Each line is parsed once, and each batch commits
    to both atomically. ``sources_df`` is the static table of file headers.
    """

    schema = hospital.EXPORT_LINE_SCHEMA

    def __init__(self, spark: SparkSession, folder: str, sources_df: DataFrame):
        super().__init__(spark, folder)
        self._headers = exports.read_headers(sources_df, hospital.COLUMN_ALIASES)

    def stays(self) -> DataFrame:
        """Return the loaded lines as typed encounter records."""
        return exports.loaded_lines(self._lines())

    def quarantine(self) -> DataFrame:
        """Return rejected lines with their text and reason, including lines from unknown files."""
        return exports.rejected_lines(self._lines())

    def result(self) -> DataFrame:
        """Return line counts by status and the number of loaded readmissions per known file."""
        status = F.col("status")
        counts_df = (
            self._lines()
            .groupBy("source_id")
            .agg(
                F.count("*").alias("n_lines"),
                F.count_if(status == exports.BLANK).alias("n_blank"),
                F.count_if(status == exports.REJECTED).alias("n_rejected"),
                F.count_if(status == exports.LOADED).alias("n_loaded"),
                F.count_if(is_readmitted() == 1).alias("n_positive"),
            )
        )
        return (
            self._headers.select("source_id")
            .join(counts_df, "source_id", "left")
            .fillna(0)
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        parsed_df = exports.read_lines(
            stream_df,
            self._headers,
            hospital.EXPORTED_ENCOUNTER_SCHEMA,
            refusal=header_problem(),
        )
        writer = parsed_df.writeStream.format("parquet").partitionBy("status")
        return writer.option("path", f"{self.folder}/lines")

    def _lines(self) -> DataFrame:
        id_fields = StructType.fromDDL("line_id bigint, source_id bigint")
        validation_fields = StructType.fromDDL(
            "reason string, line_text string, status string"
        )
        schema = StructType(
            [*id_fields, *hospital.EXPORTED_ENCOUNTER_SCHEMA, *validation_fields]
        )
        return self.spark.read.schema(schema).parquet(f"{self.folder}/lines")
