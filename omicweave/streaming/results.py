"""Streaming jobs that annotate and aggregate instrument results."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, current_timestamp, when
from pyspark.sql.streaming import StreamingQuery

from omicweave.functions.expressions import named_columns
from omicweave.functions.numbers import is_valid_intensity
from omicweave.functions.text import split_list
from omicweave.operators.joins import skew_join
from omicweave.plans.metabolomics.annotations import is_confident
from omicweave.plans.metabolomics.crosswalk import group_compound_ids_by_key
from omicweave.plans.proteomics.groups import unpivot_samples
from omicweave.sources.scratch import materialize
from omicweave.streaming.tables import (
    BATCHES_PER_SNAPSHOT,
    BatchFolders,
    UpsertTable,
    start_upsert_stream,
    start,
)

# Rows that match on all of these columns are duplicate deliveries of the same peak.
PEAK_DEDUP_KEYS = (
    "experiment_id",
    "ion_mode",
    "alignment_id",
    "exported_at",
    "metabolite_name",
    "inchikey",
)


@dataclass(frozen=True)
class AnnotationStream:
    """Streaming job that enriches each confident peak with all its compound IDs and appends it to a table."""

    folder: str

    def start(
        self, alignments: DataFrame, crosswalk: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job. The crosswalk is a static DataFrame, read once per start."""
        peaks = alignments.filter(is_confident()).select(
            "row_id", "experiment_id", "ion_mode", "metabolite_name", "inchikey"
        )
        annotated_df = skew_join(
            peaks, materialize(group_compound_ids_by_key(crosswalk)), "inchikey", "left"
        ).selectExpr(*peaks.columns, "coalesce(chebi_ids, array()) AS chebi_ids")
        return start(
            annotated_df.writeStream.format("parquet").option("path", self._path),
            self.folder,
            interval,
        )

    def annotations(self, spark: SparkSession) -> DataFrame:
        """Return the annotated peaks from all committed batches."""
        return spark.read.parquet(self._path)

    @property
    def _path(self) -> str:
        return f"{self.folder}/annotations"


@dataclass(frozen=True)
class SampleTotals:
    """Streaming job that aggregates quantification edge count, measured group count and total intensity per sample."""

    folder: str

    def start(self, groups: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the job."""
        groups_with_counts = groups.withColumn(
            "n_proteins", array_size(split_list("protein_ids"))
        )
        totals = (
            unpivot_samples(groups_with_counts, "experiment_id", "n_proteins")
            .withColumn(
                "signal",
                when(is_valid_intensity("lfq_intensity"), col("lfq_intensity")),
            )
            .groupBy(*self._table.keys)
            .agg(
                *named_columns(
                    n_edges="sum(IF(lfq_intensity = 0, 0, coalesce(n_proteins, 0)))",
                    n_measured="count(signal)",
                    total_intensity="sum(coalesce(signal, 0D))",
                )
            )
        )
        return start_upsert_stream(totals, self._table, self.folder, interval)

    def totals(self, spark: SparkSession) -> DataFrame:
        """Return the current totals for each sample."""
        return self._table.read(spark)

    @property
    def _table(self) -> UpsertTable:
        return UpsertTable(f"{self.folder}/totals", ("experiment_id", "sample_name"))


@dataclass(frozen=True)
class DailyAnnotationRates:
    """Streaming job that counts total and confident peaks per UTC day and ion mode.

    Rows are deduplicated and counted by event date no matter how late they arrive. That rules out a
    watermark, so the state holds one key per peak; use the RocksDB state store for large streams.
    """

    folder: str

    def start(
        self, alignments: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job."""
        # Unlike dropDuplicates, an aggregation combines heavily duplicated peaks map-side, before the shuffle.
        # current_timestamp() is constant within a micro-batch, so a peak is new if it has only one batch time.
        peaks = alignments.filter("exported_at IS NOT NULL").withColumn(
            "batch_time", current_timestamp()
        )
        deduplicated_df = peaks.groupBy(*PEAK_DEDUP_KEYS).agg(
            *named_columns(is_new="min(batch_time) = max(batch_time)")
        )
        return start(
            deduplicated_df.writeStream.outputMode("update").foreachBatch(
                self._count_batch
            ),
            self.folder,
            interval,
        )

    def rates(self, spark: SparkSession) -> DataFrame:
        """Return the current counts and the share of confident peaks."""
        counts = spark.read.parquet(self._counts.newest(spark).folder)
        return counts.select(
            "*", *named_columns(confident_share="n_confident / n_peaks")
        )

    def _count_batch(self, peaks: DataFrame, batch_id: int) -> None:
        spark = peaks.sparkSession
        utc_day = "date_from_unix_date(int(floor(unix_seconds(exported_at) / 86400)))"
        counts = peaks.filter("is_new").select(
            "ion_mode",
            *named_columns(export_day=utc_day, n_peaks="1L"),
            is_confident().cast("bigint").alias("n_confident"),
        )
        if batch_id > 0:
            previous_batch = self._counts.newest(spark, batch_id - 1)
            counts = counts.union(
                spark.read.schema(counts.schema).parquet(previous_batch.folder)
            )
        agg_exprs = named_columns(
            n_peaks="sum(n_peaks)", n_confident="sum(n_confident)"
        )
        self._counts.write(
            counts.groupBy("export_day", "ion_mode").agg(*agg_exprs), batch_id
        )
        self._counts.release(spark, batch_id - BATCHES_PER_SNAPSHOT.get(spark))

    @property
    def _counts(self) -> BatchFolders:
        return BatchFolders(f"{self.folder}/counts")
