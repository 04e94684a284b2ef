import random

import pyarrow as pa

import corpus_pipeline
from tablemill.llm.bpe import BytePairCodec
from tablemill.llm.jobs import RANKS_FILE
from tablemill.llm.vocabularies import read_ranks, vocabulary_path
from tests.support import assert_rows, rows

DOC_SCHEMA = "doc_id long, text string, lang string, kept string, n_chars long"
LABELS = "doc_id long, toxic int"
ITEMS = "item_id long, text string"


def random_text(seed, num_words=150):
    return " ".join(
        f"wö{number}" for number in random.Random(seed).choices(range(500), k=num_words)
    )


def make_doc_rows(texts):
    return [
        (doc_id, text, None, "x", text and len(text) or None)
        for doc_id, text in texts.items()
    ]


def test_each_stage_removes_its_target_content(spark, tables, out):
    # Synthetic texts that use "grumble" as a placeholder for a toxic term.
    passage = random_text("passage", 60)
    benchmark_text = random_text("item", 25)
    clean = {doc_id: random_text(doc_id) for doc_id in range(60)} | {
        60: None,
        61: "",
        62: f"{random_text(62)}\n{passage}",
        None: "no id",
    }
    clean[63] = random_text(63, 100_000)
    toxic = {
        doc_id: f"grumble {random_text(doc_id, 40)} grumble {random_text(-doc_id, 40)} grumble"
        for doc_id in range(100, 120)
    }
    duplicates = {200: clean[1], 201: clean[2].replace(" ", " extra ", 1)}
    overlapping = {300: f"{random_text(300)}.{passage}"}
    contaminated = {400: f"{random_text(400)} {benchmark_text.upper()}"}
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in [*range(40), *range(100, 115)]]
    docs = make_doc_rows(clean | toxic | duplicates | overlapping | contaminated)
    docs += docs[:3]
    input_dir = tables(
        documents=(DOC_SCHEMA, docs),
        labels=(LABELS, labels),
        benchmark=(ITEMS, [(1, benchmark_text)]),
    )

    result = corpus_pipeline.run(spark, input_dir, out)
    trimmed = {300: f"{random_text(300)}."}
    expected = [
        clean | duplicates | overlapping | contaminated,
        clean | overlapping | contaminated,
        clean | trimmed | contaminated,
        clean | trimmed,
    ]
    for (name, _), texts in zip(corpus_pipeline.STAGES, expected):
        stage_df = spark.read.parquet(f"{out}/{name}")
        assert (
            stage_df.schema
            == spark.read.parquet(f"{input_dir}/documents.parquet").schema
        )
        assert_rows(
            stage_df, make_doc_rows(texts) + (docs[:3] if name == "toxicity" else [])
        )
    assert_rows(result.drop("token_ids", "n_tokens"), make_doc_rows(clean | trimmed))
    texts, ids = zip(*rows(result.select("text", "token_ids")))
    decoded = BytePairCodec(read_ranks(vocabulary_path(RANKS_FILE))).decode(
        pa.array(ids)
    )
    assert decoded.to_pylist() == [(text or "").encode() for text in texts]


def test_empty_tables(spark, tables):
    input_dir = tables(
        documents=(DOC_SCHEMA, []), labels=(LABELS, []), benchmark=(ITEMS, [])
    )
    assert not rows(corpus_pipeline.run(spark, input_dir))
