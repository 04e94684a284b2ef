"""A text embedding index updated incrementally from a table's change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.text import is_not_blank
from tablemill.operators.changelog import VERSION_COL
from tablemill.streaming.latest import LatestRecordTable
from tablemill.vectors.embedding import DEFAULT_ENCODER, Encoder, embed


class EmbeddingIndex(LatestRecordTable):
    """A table of the latest change per key and its text ``embedding``. Only new or changed text is encoded.

    An index is tied to one encoder; switching encoders requires building a new index.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        text: str,
        encoder: Encoder = DEFAULT_ENCODER,
    ):
        super().__init__(spark, path, [key], [VERSION_COL])
        self.text = text
        self.encoder = encoder

    def entries(self) -> DataFrame:
        """Return the searchable records, excluding deleted records and those with blank text."""
        return self.read().filter(F.col("embedding").isNotNull())

    def _to_store(self, upserts_df: DataFrame) -> DataFrame:
        text = F.col(self.text)
        is_indexable = (F.col("change_type") != "delete") & is_not_blank(text)
        cached_embedding = F.lit(None)
        if "_stored" in upserts_df.columns:
            cached_embedding = F.when(
                is_indexable & (F.col("_stored")[self.text] == text),
                F.col("_stored.embedding"),
            )
        new_embedding = embed(
            F.when(is_indexable & cached_embedding.isNull(), text), self.encoder
        )
        return upserts_df.withColumn(
            "embedding", F.coalesce(cached_embedding, new_embedding)
        )
