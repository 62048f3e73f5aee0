import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    assert_same_rows,
)
from topictables.llm import jobs, tokenizing
from topictables.llm.packing import tokenize_and_chunk, bucket_by_length, write_buckets
from topictables.settings import session_setting


def get_tokenizer_path(name: str = "word_bpe_49k") -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}.json"


def reference_chunks(rows: list[tuple], tokenizer_path: str) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    chunks = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        start = 0
        while start < len(ids):
            length = min(2048, 2 ** ((len(ids) - start).bit_length() - 1))
            chunks.append(
                (doc_id, start, length, ids[start : start + length].tobytes(), len(ids))
            )
            start += length
    return chunks


@pytest.mark.parametrize("name", ["word_bpe_49k", "byte_bpe_50k"])
def test_chunks_match_full_text_tokenization(spark, name):
    rows = [
        *make_edge_case_rows(),
        (1, "a " * 2047),
        (2, "a " * 2048),
        (3, "it 's It's e ́   x<|endoftext|>y  12"),
    ]
    assert_same_rows(
        tokenize_and_chunk(create_documents_df(spark, rows), get_tokenizer_path(name)),
        reference_chunks(rows, get_tokenizer_path(name)),
    )


def test_token_ids_are_correct_across_cache_evictions(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED", 1500)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    encoder = tokenizing.CachingEncoder(tokenizer.to_str())
    for text in [
        "",
        *(generate_text(seed, 150).title().replace("d ", "d, ") for seed in range(12)),
    ]:
        assert (
            encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids
        )


def test_sequence_ids_follow_bucket_order_regardless_of_partitioning(spark, tmp_path):
    chunks_df = tokenize_and_chunk(
        create_documents_df(
            spark, [(n % 40, generate_text(n % 45, 50)) for n in range(50)] * 2
        ),
        max_length=32,
    )
    write_buckets(chunks_df, f"{tmp_path}/buckets")
    buckets_df = spark.read.parquet(f"{tmp_path}/buckets").select(
        *chunks_df.columns, "sequence_id", "offset"
    )
    rows = buckets_df.orderBy("sequence_id").collect()
    assert [(row.sequence_id, row.offset) for row in rows] == [
        (i, 0) for i in range(chunks_df.count())
    ]
    assert [row.length for row in rows] == sorted(
        (row.length for row in rows), reverse=True
    )
    with session_setting(spark, "spark.sql.shuffle.partitions", "37"):
        assert_same_rows(bucket_by_length(chunks_df.repartition(5)), rows)


def test_job_reports_checksum_for_each_chunk(spark, sample_dir):
    chunks = reference_chunks(
        jobs.read_corpus(spark, sample_dir).select("doc_id", "text").collect(),
        get_tokenizer_path(),
    )
    expected = [
        (doc_id, start, length, zlib.crc32(ids), n_tokens)
        for doc_id, start, length, ids, n_tokens in chunks
    ]
    assert_same_rows(
        jobs.packed_sequences(spark, sample_dir).drop("sequence_id", "offset"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        bucket_by_length(tokenize_and_chunk(create_documents_df(spark, []))).collect()
        == []
    )
