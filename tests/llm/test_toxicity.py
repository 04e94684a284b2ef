import random

import numpy as np
import pyarrow as pa
import pytest

from tablemill.llm import toxicity
from tablemill.llm.jobs import toxicity_report
from tablemill.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.support import assert_rows, roc_area, rows

DOCS = "doc_id long, text string"
LABELS = "doc_id long, toxic int"


def make_synthetic_text(doc_id):
    """Generate synthetic text, inserting variants of a placeholder toxic term for every fifth ID."""
    rng = random.Random(doc_id)
    words = [
        f"w{int(rng.paretovariate(0.4)) % 900}" for _ in range(rng.randrange(30, 200))
    ]
    for i in range(0, len(words) * (doc_id % 5 == 0), 25):
        words[i] = "Grumble" + rng.choice(["s", "head", "face"])
    return " ".join(words)


def make_labeled_corpus(count):
    return [(doc_id, make_synthetic_text(doc_id)) for doc_id in range(count)], [
        (doc_id, int(doc_id % 5 == 0)) for doc_id in range(count)
    ]


def test_classifies_unseen_texts_and_handles_edge_cases(frame):
    docs, labels = make_labeled_corpus(600)
    docs += [(600, None), (601, ""), (None, "x"), docs[0], (602, "a"), (603, "b")]
    labels += [
        (600, 1),
        (601, 0),
        (None, 1),
        (602, None),
        (603, 7),
        (999, 1),
        labels[1],
    ]
    model = fit_toxicity(frame(DOCS, docs), frame(LABELS, labels), rows_per_class=200)
    scores = model.evaluate(
        pa.array([make_synthetic_text(doc_id) for doc_id in range(1000, 1400)])
    )[3]
    assert ((scores >= 0.5) == (np.arange(400) % 5 == 0)).mean() >= 0.99

    clean = [
        None,
        "",
        "?!",
        make_synthetic_text(1),
        make_synthetic_text(1),
        make_synthetic_text(2) * 3000,
    ]
    toxic = ["w1 w2 GRUMBLEST w1", make_synthetic_text(5) * 3000]
    df = frame(
        "text string, score string, row int",
        [(text, "x", None) for text in clean + toxic],
    )
    assert_rows(drop_toxic(df, model), [(text, "x", None) for text in clean])
    assert rows(score_toxicity(df.limit(1), model).select("n_words", "score")) == [
        (0, model.base_rate)
    ]


@pytest.mark.parametrize("count", [0, 3])
def test_falls_back_to_base_rate_when_a_class_is_missing(frame, count):
    docs = frame(
        DOCS, [(doc_id, make_synthetic_text(doc_id)) for doc_id in range(count)]
    )
    model = fit_toxicity(docs, frame(LABELS, [(doc_id, 0) for doc_id in range(count)]))
    assert_rows(
        score_toxicity(docs, model).select("score"), [(0.5 / (count + 2),)] * count
    )
    assert model.evaluate(pa.array(["anything"]))[3] == pytest.approx(0.5 / (count + 2))


def test_ngram_probabilities_sum_to_one_per_class_and_default_to_kneser_ney():
    keys = np.array([1 << 32 | 1, 1 << 32 | 2, 2 << 32 | 1])
    counts = np.array([3, 1, 2])
    level = toxicity._NgramLevel.smooth(
        keys, keys >> 32, counts, np.array([[1, 0.2], [1, 4], [1, 1]])
    )
    for context in (9, 2, 1):
        probabilities = level.probabilities(
            context << 32 | np.arange(4), np.full(4, context), 0.25
        )
        np.testing.assert_allclose(probabilities.sum(axis=0), 1, rtol=1e-6)
    np.testing.assert_allclose(
        probabilities[:, 0], np.array([0, 2.25, 0.25, 0]) / 4 + 0.75 * 2 / 4 * 0.25
    )


def test_held_out_labels_do_not_leak_into_training(spark, tables):
    docs, labels = make_labeled_corpus(200)
    baseline = rows(
        toxicity_report(spark, tables(documents=(DOCS, docs), labels=(LABELS, labels)))
    )
    held_out_ids = {doc_id for doc_id, is_held_out, *_ in baseline if is_held_out}
    input_dir = tables(
        labels=(
            LABELS,
            [(doc_id, label ^ (doc_id in held_out_ids)) for doc_id, label in labels],
        )
    )
    assert_rows(toxicity_report(spark, input_dir), baseline)


def test_held_out_accuracy(spark, data_dir, duck):
    labels = duck(
        "SELECT doc_id, toxic FROM labels WHERE toxic IS NOT NULL"
    ).to_pandas()
    scored = toxicity_report(spark, data_dir).toPandas().merge(labels).query("held_out")
    assert (
        roc_area(scored.toxic, scored.score) >= 0.9
        and (scored.predicted == scored.toxic).mean() >= 0.93
    )
