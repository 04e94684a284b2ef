"""Report jobs over a directory of corpus tables. Each job applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.llm.bpe import BytePairCodec, encode_texts
from tablemill.llm.decontamination import find_contamination
from tablemill.llm.html_text import extract_main_text, fit_weights, label_by_markup
from tablemill.llm.kd_search import quantize, top_k
from tablemill.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from tablemill.llm.substring_dedup import remove_repeated_words
from tablemill.llm.suffix_dedup import remove_repeated_bytes
from tablemill.llm.token_counts import count_tokens
from tablemill.llm.toxicity import fit_toxicity, score_toxicity
from tablemill.llm.vocabularies import read_merge_list, read_ranks, vocabulary_path
from tablemill.sources.files import read_table

__all__ = [
    "contamination_report",
    "embedding_neighbours",
    "encoding_report",
    "near_duplicate_report",
    "page_texts",
    "repeated_bytes_report",
    "repeated_words_report",
    "token_count_report",
    "toxicity_report",
]

MERGES_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _removed_size() -> Column:
    return F.aggregate(
        "removed_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report documents containing an exact or edited copy of a benchmark item, with the item and match location."""
    return find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def token_count_report(
    spark: SparkSession,
    data_dir: str,
    limit: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the context length ``limit``."""
    counts_df = count_tokens(
        _read_documents(spark, data_dir),
        read_merge_list(vocabulary_path(MERGES_FILE, tokenizer_dir)),
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return counts_df.select(
        "doc_id", n_bytes, "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def encoding_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count and the SHA-256 hashes of its token ids and round-trip decoded bytes."""
    codec = BytePairCodec(read_ranks(vocabulary_path(RANKS_FILE, tokenizer_dir)))
    return encode_texts(
        _read_documents(spark, data_dir), codec, round_trip=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_bytes_report(
    spark: SparkSession, data_dir: str, min_bytes: int = 50
) -> DataFrame:
    """Count the bytes and spans each document duplicates from earlier documents, and hash the remaining content."""
    return remove_repeated_bytes(_read_documents(spark, data_dir), min_bytes).select(
        "doc_id",
        "n_bytes",
        _removed_size().alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_words_report(
    spark: SparkSession, data_dir: str, min_words: int = 50
) -> DataFrame:
    """Count the words each document duplicates from earlier documents, and hash the remaining content."""
    return remove_repeated_words(_read_documents(spark, data_dir), min_words).select(
        "doc_id",
        "n_words",
        _removed_size().alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_report(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, threshold: float = 0.85
) -> DataFrame:
    """Report each document's near-duplicate cluster and whether it is the canonical copy to keep."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), SimilarityConfig(shingle_words, threshold)
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. Labels for about 20% of the ids are held out for evaluation."""
    docs_df = _read_documents(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(
        docs_df, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs_df, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top-k neighbours by inner product for each id divisible by ``query_every``, excluding self-matches."""
    vectors_df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("embedding")
    )
    return top_k(vectors_df, vectors_df.filter(F.col("vec_id") % query_every == 0), k)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page, using weights fitted on pages whose markup identifies the article."""
    pages_df = read_table(spark, data_dir, "pages")
    extracted_df = extract_main_text(pages_df, fit_weights(label_by_markup(pages_df)))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
