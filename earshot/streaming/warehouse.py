"""Streaming jobs that load the star schema. Its tables are their only state, so a replayed batch inserts nothing."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from earshot.genres.enrich import link_genres, pending_artists
from earshot.genres.responses import usable_responses
from earshot.history.polls import HOURS_BETWEEN_RUNS
from earshot.jobs import ingest
from earshot.operators.joins import skew_join
from earshot.operators.keys import first_per_key
from earshot.schema import ARTIST_GENRES, ARTISTS
from earshot.sources.tag_service import RESPONSE_ORDER, TagLookup
from earshot.sources.warehouse import Batch, Warehouse
from earshot.streaming.job import MicroBatchJob

SCHEDULE = f"{HOURS_BETWEEN_RUNS} hours"


class IngestStream(MicroBatchJob):
    """Loads each batch of polls, then retries enrichment for every artist that still has no genre.

    Run it on demand with ``catch_up``, or continuously with ``start(polls, every=SCHEDULE)``. Every trigger
    runs a batch, even without new polls. The ``after_batch`` callback receives the rows that each batch wrote.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        lookup: TagLookup,
        after_batch: Callable[[Batch], None] | None = None,
    ):
        super().__init__(warehouse.spark, f"{warehouse.root}/streams/ingest")
        self.warehouse = warehouse
        self.lookup = lookup
        self.after_batch = after_batch

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Add a heartbeat source, because Spark skips triggers with no input. Heartbeat rows are filtered out."""
        heartbeat_df = self.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )
        return super().writer(
            stream_df.unionByName(
                heartbeat_df.filter("value < 0").select(), allowMissingColumns=True
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Run the ingest job on the batch's polls."""
        written_batch = ingest(self.warehouse, batch_df, self.lookup)
        if self.after_batch:
            self.after_batch(written_batch)


class EnrichmentStream(MicroBatchJob):
    """Enriches each artist that has no genre with the tags from the first usable response received for its name."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, f"{warehouse.root}/streams/enrichment")
        self.warehouse = warehouse

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Link genres to the pending artists that have a usable response in the batch."""
        pending_df = pending_artists(
            self.warehouse.read(ARTISTS), self.warehouse.read(ARTIST_GENRES)
        )
        first_responses = first_per_key(
            usable_responses(batch_df), ["lookup_name"], RESPONSE_ORDER
        )
        link_genres(
            self.warehouse, skew_join(pending_df, first_responses, "lookup_name")
        )
