import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_DOCS, generate_text
from tests.support import (
    create_arrow_table,
    assert_rows,
    collect_sorted_rows,
    write_tables,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, n_chars long, row string, kept string"


def tables(
    input_dir, docs: list[tuple], labels: list[tuple], benchmark_items: list[tuple]
) -> str:
    write_tables(
        input_dir,
        documents=create_arrow_table(add_metadata_columns(docs), DOCUMENTS_SCHEMA),
        labels=create_arrow_table(labels, "doc_id long, toxic int"),
        benchmark=create_arrow_table(benchmark_items, "item_id long, text string"),
    )
    return str(input_dir)


def add_metadata_columns(docs: list[tuple]) -> list[tuple]:
    return [
        (doc_id, text, None if text is None else len(text), "mine", None)
        for doc_id, text in docs
    ]


def test_each_stage_changes_only_targeted_rows(spark, tmp_path):
    # The toxic term and the password are synthetic test values.
    toxic_docs = [
        (
            doc_id,
            f"{generate_text(20, doc_id)} zorkwad {generate_text(20, doc_id + 200)}",
        )
        for doc_id in range(40)
    ]
    clean_docs = [(doc_id, generate_text(40, doc_id)) for doc_id in range(40, 200)]
    original_text = generate_text(200, 500)
    benchmark_text = generate_text(40, 501)
    duplicate_docs = [
        (501, f"{original_text} ba"),
        (903, generate_text(30, 903)),
        (904, generate_text(30, 903)),
    ]
    contaminated_doc = (502, f"{generate_text(40, 502)} {benchmark_text}")
    doc_with_secret = (503, "my password=abcdefghijklmn ok")
    docs = [
        *toxic_docs,
        *clean_docs,
        (500, original_text),
        duplicate_docs[0],
        contaminated_doc,
        doc_with_secret,
        *EDGE_CASE_DOCS,
    ]
    labels = [(doc_id, int(doc_id < 40)) for doc_id in range(200)]
    input_dir = tables(tmp_path / "in", docs, labels, [(1, benchmark_text)])

    packed_df = corpus_pipeline.run(spark, input_dir, str(tmp_path / "out"))

    redacted_doc = (503, "my [REDACTED] ok")
    expected_changes = [
        (toxic_docs, []),
        (duplicate_docs, []),
        ([contaminated_doc], []),
        ([doc_with_secret], [redacted_doc]),
    ]
    for (stage_name, _), (removed_rows, added_rows) in zip(
        corpus_pipeline.STAGES, expected_changes
    ):
        for row in removed_rows:
            docs.remove(row)
        docs += added_rows
        assert_rows(
            spark.read.parquet(str(tmp_path / "out" / stage_name)),
            add_metadata_columns(docs),
        )
    assert_rows(
        packed_df.filter("piece = 0").select("doc_id"),
        [(doc_id,) for doc_id, _ in docs],
    )
    assert max(collect_sorted_rows(packed_df.selectExpr("offset + length"))) == (4096,)


@pytest.mark.parametrize("docs", [[], [(1, None)]])
def test_handles_empty_tables_and_null_text(spark, tmp_path, docs):
    assert corpus_pipeline.run(spark, tables(tmp_path, docs, [], [])).count() == len(
        docs
    )
