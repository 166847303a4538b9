"""VCF files held back until the manifest that names their sample arrives.

Deliveries come in any order. A stream of file and manifest arrivals keeps, for each
landing directory and sample, the files that still wait and when the manifest came. This
state lives in the query's checkpoint, so a restart forgets no file. Files are admitted by
the times of arrival alone, so it makes no difference how the stream is cut.

What happens to each file is kept as events under a folder of its own, from which a report
can be made at any time, also on files that still wait.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cohortlake.operators import vcf as V
from cohortlake.operators.joins import broadcast_if_small
from cohortlake.operators.landing import landing_inventory
from cohortlake.operators.store import CuratedStore, load_variants
from cohortlake.session import discard_staged

_EVENTS = ("landing_dir string, file_name string, sample_id string, arrived_at timestamp, "
           "admitted_at timestamp")
_STATE = "manifest_at long, file_names array<string>, arrivals array<long>"


def _admit(key: tuple[str, str], arrivals: Iterator[pd.DataFrame], state: GroupState
           ) -> Iterator[pd.DataFrame]:
    """Events of one sample's files; times are microseconds since 1970.

    A file gives an event when it begins to wait and one when it is admitted.
    """
    manifest_at, names, times = state.get if state.exists else (None, [], [])
    waiting, new = dict(zip(names, times)), {}
    for batch in arrivals:
        for name, at in zip(batch["file_name"], batch["at"]):
            if name is not None:
                new[name] = min(int(at), new.get(name, int(at)))
            elif manifest_at is None or at < manifest_at:
                manifest_at = int(at)
    files = new if manifest_at is None else waiting | new
    state.update((manifest_at, [], []) if manifest_at is not None else
                 (None, [*(waiting | new)], [*(waiting | new).values()]))
    yield pd.DataFrame({
        "landing_dir": key[0], "file_name": list(files), "sample_id": key[1], "arrived": list(files.values()),
        "admitted": pd.array([None if manifest_at is None else max(manifest_at, t) for t in files.values()],
                             "Int64")})


class WaitingRoom:
    """Loads files into ``store`` once their manifest is there; its records are under ``root``."""

    def __init__(self, spark: SparkSession, root: str, store: CuratedStore):
        self.spark, self.root, self.store = spark, root.rstrip("/"), store

    def start(self, files: DataFrame, manifests: DataFrame, lines: DataFrame,
              available_now: bool = False, processing_time: str = "1 minute") -> StreamingQuery:
        """Start or resume the stream.

        ``files`` is a stream of the landing zone's listing; ``manifests`` one of the samples
        that arrived manifests name (landing_dir, sample_id, arrived_at). ``lines`` are the VCF
        files' lines, of which a micro-batch reads those of its directories.
        """
        at = F.unix_micros("arrived_at").alias("at")
        events = landing_inventory(files).select("landing_dir", "sample_id", "file_name", at).union(
            manifests.select("landing_dir", "sample_id", F.lit(None).cast("string"), at))
        events = events.groupBy("landing_dir", "sample_id").applyInPandasWithState(
            _admit, "landing_dir string, file_name string, sample_id string, arrived long, admitted long",
            _STATE, "append", GroupStateTimeout.NoTimeout)
        events = events.select("landing_dir", "file_name", "sample_id",
                               F.timestamp_micros("arrived").alias("arrived_at"),
                               F.timestamp_micros("admitted").alias("admitted_at"))
        writer = (events.writeStream.outputMode("append")
                  .foreachBatch(lambda batch, number: self._load(batch, number, lines))
                  .option("checkpointLocation", f"{self.root}/checkpoint"))
        return (writer.trigger(availableNow=True) if available_now
                else writer.trigger(processingTime=processing_time)).start()

    def _load(self, events: DataFrame, number: int, lines: DataFrame) -> None:
        """Record a micro-batch's events and load the files that it admits.

        Both can be repeated after a failure: events are written under the batch's number, and
        variants that are stored already are not stored again.
        """
        path = f"{self.root}/events/{number}"
        events.write.mode("overwrite").parquet(path)
        admitted = self.spark.read.schema(_EVENTS).parquet(path).filter("admitted_at is not null").select(
            *V.FILE_ID)
        folders = sorted(r[0] for r in admitted.select("landing_dir").distinct().collect())
        if folders:
            with discard_staged(self.spark):
                own = lines.filter(F.col("landing_dir").isin(folders)).join(
                    broadcast_if_small(admitted), V.FILE_ID, "left_semi")
                load_variants(self.store, V.decode_vcf(own), folders, datetime.now(timezone.utc))

    def report(self, as_of: datetime, max_wait_days: int = 10) -> DataFrame:
        """Every file seen, when it was admitted, and whether it waited longer than allowed.

        Files that still wait have no ``admitted_at``; their wait is counted up to ``as_of``.
        """
        file = Window.partitionBy(*V.FILE_ID).orderBy(F.col("admitted_at").asc_nulls_last(), "arrived_at")
        until = F.coalesce("admitted_at", F.lit(as_of).cast("timestamp"))
        wait = F.unix_micros(until) - F.unix_micros("arrived_at")
        return (self.spark.read.schema(_EVENTS).parquet(f"{self.root}/events/*")
                .withColumn("n", F.row_number().over(file)).filter("n = 1").drop("n")
                .withColumn("overdue", wait > max_wait_days * 86_400_000_000))
