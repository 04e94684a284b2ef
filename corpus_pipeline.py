"""From raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes the SparkSession, the previous stage's output and the input data directory. Its output is written
as Parquet to the shared workspace before the next stage starts.

    spark-submit --conf spark.checkpoint.dir=hdfs:///work corpus_pipeline.py hdfs:///data hdfs:///tokens
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.columns import to_column
from tablemill.llm.bpe import BytePairCodec, encode_texts
from tablemill.llm.decontamination import decontaminate
from tablemill.llm.jobs import RANKS_FILE
from tablemill.llm.near_duplicates import drop_near_duplicates
from tablemill.llm.suffix_dedup import remove_repeated_bytes
from tablemill.llm.toxicity import drop_toxic, fit_toxicity
from tablemill.llm.vocabularies import read_ranks, vocabulary_path
from tablemill.session import build_session
from tablemill.sources.files import read_table
from tablemill.workspace import Workspace


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the ``labels`` table. Documents with no words are kept."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates (five-word shingles, similarity threshold 0.8), keeping the lowest ID in each group."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove substrings of at least 50 bytes that appear in an earlier document, and update ``n_chars``.

    Removal respects character boundaries. Documents reduced to whitespace are dropped. Unmodified documents are
    kept, even if null or empty.
    """
    metadata = F.struct(*(to_column(name) for name in docs.columns if name != "text"))
    deduped = remove_repeated_bytes(
        docs.select(
            "doc_id",
            "text",
            metadata.alias("rest"),
            F.isnotnull("text").alias("has_text"),
        ),
        whole_characters=True,
    )
    text = F.when(F.col("has_text"), F.col("kept").cast("string"))
    changed = F.size("removed_spans") > 0
    columns = {name: F.col("rest")[name] for name in docs.columns} | {"text": text}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(changed, F.length(text)).otherwise(
            columns["n_chars"]
        )
    return deduped.filter(~changed | text.rlike(r"\S")).select(
        *(column.alias(name) for name, column in columns.items())
    )


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of an item in the ``benchmark`` table."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, adding ``token_ids`` and ``n_tokens``. Null text produces no tokens."""
    encoded = encode_texts(docs, BytePairCodec(read_ranks(vocabulary_path(RANKS_FILE))))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", filter_toxic),
    ("near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeats),
    ("decontamination", drop_leaks),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each output to ``output_dir`` or the shared workspace."""
    workspace = Workspace(spark, "corpus_pipeline", output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.store(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.split("\n")[0])
    parser.add_argument(
        "data_dir", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="gets one table per stage")
    arguments = parser.parse_args()
    run(build_session("corpus_pipeline"), arguments.data_dir, arguments.output_dir)
