import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_documents_df,
    generate_text,
    read_table_rows,
)
from tests.support import assert_rows, create_df
from ticktally.llm import crf, jobs
from ticktally.llm.toxicity import (
    _sample_training_data,
    drop_toxic_documents,
    fit_toxicity,
    score_toxicity,
)

LABELS_SCHEMA = "doc_id long, toxic int"

# A made-up insult.
TOXIC_PHRASE = "Zorkwad quaxhole"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            doc_id,
            f"{generate_text(30, doc_id)} {TOXIC_PHRASE * (doc_id % 4 == 0)} {generate_text(30, doc_id + 500)}",
        )
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    labels += [
        (0, 1),
        (4, 0),
        (1, None),
        (None, 1),
        (-3, 1),
        (-2, 1),
        (903, 0),
        (5000, 1),
    ]
    docs_df = create_documents_df(spark, rows + EDGE_CASE_DOCS, "toxic", "draw")
    return fit_toxicity(docs_df, create_df(spark, labels, LABELS_SCHEMA))


def test_holdout_precision_and_recall_meet_thresholds(spark, test_data):
    data_dir = test_data / "sf0.1"
    labels = dict(read_table_rows(data_dir, "labels", "doc_id", "toxic"))
    rows = jobs.toxicity_scores(spark, str(data_dir)).collect()
    assert len(rows) == len(read_table_rows(data_dir, "documents", "doc_id"))
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    holdout_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    true_positives = sum(row.predicted and labels[row.doc_id] for row in holdout_rows)
    assert true_positives >= 0.9 * sum(row.predicted for row in holdout_rows)
    assert true_positives >= 0.7 * sum(labels[row.doc_id] for row in holdout_rows)


def test_spans_locate_toxic_phrase_even_at_end_of_long_text(spark, model):
    rows = [
        (1, f"🙂 {generate_text(9, 1001)}, {TOXIC_PHRASE.upper()}! ba"),
        (2, f"{generate_text(50_000, 1002)} {TOXIC_PHRASE}"),
    ]
    for row in score_toxicity(create_documents_df(spark, rows), model).collect():
        assert row.score > 0.5
        assert [row.text[start:end].lower() for start, end in row.spans] == [
            TOXIC_PHRASE.lower()
        ]


def test_edge_case_rows_are_non_toxic_and_unchanged(spark, model):
    docs_df = create_documents_df(
        spark, [*EDGE_CASE_DOCS, (None, TOXIC_PHRASE)], "score", "spans"
    )
    assert_rows(
        drop_toxic_documents(docs_df, model),
        [(*row, "mine", "mine") for row in EDGE_CASE_DOCS],
    )
    no_words_df = (
        score_toxicity(docs_df, model)
        .filter("doc_id < 0")
        .selectExpr("score", "size(spans)")
    )
    assert_rows(no_words_df, [(0.0, 0)] * 3)
    assert score_toxicity(create_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_model_trained_without_both_classes_flags_nothing(spark, labels):
    docs_df = create_documents_df(spark, [(1, TOXIC_PHRASE)])
    assert (
        drop_toxic_documents(
            docs_df, fit_toxicity(docs_df, create_df(spark, labels, LABELS_SCHEMA))
        ).count()
        == 1
    )


def test_duplicate_doc_id_does_not_skew_training_sample(spark):
    rows = [(max(i, 0), generate_text(10, 1000 + i)) for i in range(-600, 20)]
    labels_df = create_df(spark, [(doc_id, 0) for doc_id in range(20)], LABELS_SCHEMA)
    sample = _sample_training_data(
        create_documents_df(spark, rows), labels_df, most=20, most_bytes=5000
    )
    assert len(sample) == len(set(sample["draw"].to_pylist())) == 20


def test_crf_marginals_match_brute_force_enumeration():
    emissions = np.random.default_rng(0).normal(0, 3, 13)
    bounds = np.array([0, 7, 7, 8, 13])
    node_marginals, edge_marginals = crf.compute_marginals(emissions, 1.7, bounds)
    for start, end in pairwise(np.unique(bounds)):
        tags = np.array(list(product((0, 1), repeat=end - start)))
        edge_features = tags[:, 1:] * tags[:, :-1]
        weights = np.exp(tags @ emissions[start:end] + 1.7 * edge_features.sum(axis=1))
        assert node_marginals[start:end] == pytest.approx(
            weights @ tags / weights.sum()
        )
        assert edge_marginals[start : end - 1] == pytest.approx(
            weights @ edge_features / weights.sum()
        )
    assert edge_marginals[6] == edge_marginals[7] == 0
