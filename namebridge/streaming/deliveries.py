"""Streaming job that links the records in delivered files as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from namebridge.linker import LinkerModel
from namebridge.operators.decisions import SimilarityLinker
from namebridge.operators.deliveries import DELIVERY_KEYS, Deliveries
from namebridge.plans.parallel import run_concurrently
from namebridge.plans.staging import materialize
from namebridge.sources.link_files import write_links
from namebridge.streaming.job import StreamJob


class DeliveryLedger(StreamJob):
    """Links each delivered file once, quarantines invalid files and records, and keeps one ledger row per file.

    Each batch's links are published under ``links/<batch>`` as ``file_id|test_index|company_id``. The ledger is
    written last, so any file listed in it has been fully processed.
    """

    def __init__(
        self, spark: SparkSession, folder: str, linker: SimilarityLinker | LinkerModel
    ):
        super().__init__(spark, folder)
        self.linker = linker
        self.ledger = self.table("ledger")
        self.quarantine = self.table("quarantine")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("file_id", "file_text")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.ledger.has(batch_id):
            return
        deliveries = Deliveries.parse(batch_df)
        links_df = materialize(self.linker.link(deliveries.good_records, DELIVERY_KEYS))
        run_concurrently(
            self.spark,
            lambda: write_links(
                links_df, f"{self.folder}/links/{batch_id}", DELIVERY_KEYS
            ),
            lambda: self.quarantine.merge(deliveries.quarantine, batch_id),
        )
        self.ledger.merge(deliveries.ledger(links_df), batch_id)

    def result(self) -> DataFrame:
        return self.ledger.read()
