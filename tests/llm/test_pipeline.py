from collections import defaultdict
from pathlib import Path

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reelscore import cli
from reelscore.llm import reports
from reelscore.llm.tables import BYTE_TOKENIZER, tokenizer_path
from reelscore.sources.snapshots import get_latest
from reelscore.sources.tables import literal_table
from tests.llm.support import EDGE_CASE_TEXTS, random_text, with_conflicting_columns
from tests.llm.test_toxicity import (
    LABELS_SCHEMA,
    TRAINING_DOCS,
    TRAINING_LABELS,
    make_toxic_text,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
QUESTION = random_text(5000, 30)
PLANTED_DOCS = {
    1000: "too short",
    1001: make_toxic_text(1001),
    1002: TRAINING_DOCS[1][1],
    1003: TRAINING_DOCS[2][1] + " and more",
    1004: f"{random_text(1004, 60)} {QUESTION}",
    **dict(enumerate(EDGE_CASE_TEXTS, start=1010)),
}
# Document 2000 is a near-duplicate of a toxic text, so it is retained only if that text is filtered out first.
CLEAN_DOCS = {2000: random_text(5, 120), 2001: random_text(2001, 30_000)}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        *TRAINING_DOCS,
        TRAINING_DOCS[3],
        *PLANTED_DOCS.items(),
        *CLEAN_DOCS.items(),
    ]
    docs = [
        (n, text, None, f"host{n % 7}" if n % 9 else None, None) for n, text in texts
    ]
    tables = {
        "documents": with_conflicting_columns(
            literal_table(spark, docs, DOCUMENTS_SCHEMA)
        ),
        "labels": literal_table(spark, TRAINING_LABELS, LABELS_SCHEMA),
        "benchmark": literal_table(
            spark, [(1, QUESTION)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_pipeline_drops_bad_documents_and_tokenizes_clean_ones(spark, corpus_dir):
    chunks = sorted(corpus_pipeline.run(spark, corpus_dir).collect())
    sequences = {row.bin_id: row.sequence_ids for row in chunks if row.bin_offset == 0}
    tokens_by_doc = defaultdict(list)
    for row in chunks:
        assert len(sequences[row.bin_id]) == row.capacity
        tokens_by_doc[row.doc_id] += sequences[row.bin_id][row.bin_offset :][
            : row.n_tokens
        ]

    tokenizer = Tokenizer.from_file(str(tokenizer_path(BYTE_TOKENIZER)))
    expected_docs = {
        n: TRAINING_DOCS[n][1] for n, is_toxic in TRAINING_LABELS if not is_toxic
    } | CLEAN_DOCS
    assert tokens_by_doc == {
        n: tokenizer.encode(expected_docs[n] + "<|endoftext|>").ids
        for n in expected_docs
    }


def test_stage_records_manifest_warning_when_it_cannot_train(
    spark, table, tmp_path, folder, monkeypatch
):
    table(TRAINING_DOCS[:5], "doc_id bigint, text string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    table([(1, 0)], LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[1:2])
    assert corpus_pipeline.run(spark, str(tmp_path), folder.path).count() == 5
    (warning,) = get_latest(folder / "toxicity").notes["warnings"]
    assert "both classes" in warning


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_null_rows_and_empty_input(spark, table, corpus_dir, name, stage):
    for rows in ([], [(None,) * 5, (1, "", None, None, None)]):
        docs_df = with_conflicting_columns(table(rows, DOCUMENTS_SCHEMA))
        actual_df = stage(spark, docs_df, corpus_dir)
        assert len(actual_df.collect()) == (0 if name == "quality" else len(rows))
        assert name == "packing" or actual_df.dtypes == docs_df.dtypes


def test_every_report_is_a_documented_job():
    readme = Path(reports.__file__).with_name("README.md").read_text()
    jobs = cli.discover_jobs([reports])
    usage = cli.build_parser([reports]).format_help()
    assert len(jobs) == 15
    assert all(name in usage and f"`{name}`" in readme for name in jobs)
