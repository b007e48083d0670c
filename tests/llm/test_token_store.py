import struct
import zlib
from pathlib import Path

import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from reelscore.llm import token_store
from reelscore.llm.reports import token_store_index
from reelscore.llm.tables import WORD_TOKENIZER, tokenizer_path
from reelscore.llm.token_store import STORE_SCHEMA, read_token_store, write_token_store
from reelscore.operators.skew import scanned_bytes, shuffle_partitions
from reelscore.sources.scratch import materialize
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, read_pandas, session_settings

TOKENIZER_PATH = tokenizer_path(WORD_TOKENIZER)


def encode_sorted_docs(docs, eos_token_id):
    tokenizer = Tokenizer.from_file(str(TOKENIZER_PATH))
    offset = 0
    for doc_id, text in sorted(docs, key=lambda row: (row[0] is not None, row[0] or 0)):
        ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            eos_token_id,
        ]
        yield doc_id, offset, len(ids), ids
        offset += len(ids)


def list_token_files(folder):
    return sorted(Path(folder.path).glob("ids/*.orc"))


def test_token_store_index_matches_reference(spark, sample_dir):
    docs = read_pandas(sample_dir, "documents")
    expected = [
        (*row, zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for *row, ids in encode_sorted_docs(zip(docs.doc_id, docs.text), 1)
    ]
    assert sorted(token_store_index(spark, sample_dir).collect()) == expected


def test_edge_case_rows_round_trip_in_doc_id_order(table, folder):
    docs = [(7 - n, text) for n, text in enumerate(EDGE_CASE_TEXTS)] + [(None, "no id")]
    docs += [(-3, random_text(1, 100_000)), (9, "a <|endoftext|> b")] + [
        (8, "copy")
    ] * 50
    write_token_store(
        with_conflicting_columns(table(docs, DOCS_SCHEMA)),
        folder,
        TOKENIZER_PATH,
        49407,
        n_parts=3,
    )
    expected = list(encode_sorted_docs(docs, 49407))
    assert read_token_store(folder).sort("start").collect() == expected
    stored_doc_ids = [
        n
        for file in list_token_files(folder)
        for n in orc.read_table(file)["doc_id"].to_pylist()
    ]
    assert stored_doc_ids == [doc_id for doc_id, *_ in expected]


def test_file_count_scales_with_input_size_beyond_shuffle_partitions(
    table, folder, monkeypatch
):
    docs = [(n, random_text(n, 50)) for n in range(400)]
    docs_df = materialize(table(docs, DOCS_SCHEMA))
    monkeypatch.setattr(token_store, "PART_BYTES", scanned_bytes(docs_df) // 20)
    write_token_store(docs_df, folder, TOKENIZER_PATH, 1)
    assert len(list_token_files(folder)) >= 20 > shuffle_partitions(docs_df)
    assert read_token_store(folder).sort("start").collect() == list(
        encode_sorted_docs(docs, 1)
    )


def test_orc_stripes_support_parallel_reads_and_predicate_pushdown(spark, folder):
    docs_df = spark.range(0, 60_000, 2).selectExpr(
        "id AS doc_id", "md5(string(id % 997)) AS text"
    )
    orc_options = {"orc.stripe.row.count": 5000}
    write_token_store(docs_df, folder, TOKENIZER_PATH, 1, n_parts=1, **orc_options)
    (file,) = map(orc.ORCFile, list_token_files(folder))
    assert (
        file.nstripes >= 5
        and file.row_index_stride == 1000
        and file.file_version == "0.12"
    )

    def scan():
        return spark.read.schema(STORE_SCHEMA).orc(f"{folder.path}/ids")

    def count_scanned_rows(doc_id):
        filtered_df = scan().where(f"doc_id = {doc_id}")
        filtered_df.collect()
        scan_node = (
            filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        )
        return scan_node.metrics().apply("numOutputRows").value()

    assert "EqualTo(doc_id,8)" in get_physical_plan(
        read_token_store(folder).where("doc_id = 8")
    )
    assert count_scanned_rows(31_000) == 1000
    # This odd ID is within a row group's min/max range, so only the Bloom filter can prune the group.
    assert count_scanned_rows(31_001) == 0
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(file.file_length // 5)}
    ):
        assert scan().selectExpr("spark_partition_id()").distinct().count() >= 4


def test_empty_input_writes_empty_store(table, folder):
    with pytest.raises(FileNotFoundError):
        read_token_store(folder)
    write_token_store(table([], DOCS_SCHEMA), folder, TOKENIZER_PATH, 1)
    assert read_token_store(folder).collect() == []
