"""Tests for encoding, flat token files and wavelet shards against the reference tokenizer and NumPy."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelkin.llm import encoding, files, queries, token_counts, token_shards
from reelkin.llm.documents import read_corpus_table
from reelkin.llm.wavelet import WaveletMatrix
from tests.comparing import as_tuples, assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_rows,
    generate_text,
)

side_by_side = pytest.mark.side_by_side

EDGE_CASE_FRAGMENTS = [*"ab sStd'1.,!é数\n\t\r\x0b\x1c\x7f\x85  　", "  ", "'ll", " \n"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(encoding.default_vocabulary())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return encoding.Encoder(tokenizer.to_str(), specials_are_text=False)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_encoding_matches_reference(encoder, tokenizer, texts):
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    expected = [reference_token_ids(tokenizer, text) for text in texts]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, np.cumsum(counts)[:-1])
    ] == expected


@settings(max_examples=600)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(encoder, tokenizer, texts):
    assert_encoding_matches_reference(encoder, tokenizer, texts)


def test_encoding_is_correct_after_cache_eviction(encoder, tokenizer, monkeypatch):
    monkeypatch.setattr(encoding, "_CACHED_PIECES", 50)
    for seed in range(4):
        assert_encoding_matches_reference(
            encoder, tokenizer, [generate_text(seed, 100), *EDGE_CASE_TEXTS[:-1]]
        )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    word_tokenizer = Tokenizer.from_file(
        encoding.default_vocabulary().replace("byte_bpe_50", "word_bpe_49")
    )
    assert_encoding_matches_reference(
        encoding.Encoder(word_tokenizer.to_str(), False),
        word_tokenizer,
        EDGE_CASE_TEXTS[:-1],
    )


@side_by_side
def test_separator_scan_finds_every_written_document(spark, tmp_path):
    rows = [(n, generate_text(n, 9 * n)) for n in range(40)] + make_edge_case_rows()
    output_dir = str(tmp_path / "a b")
    written_df = token_counts.write_flat_tokens(make_documents(spark, rows), output_dir)
    scanned_df = token_counts.scan_separators(
        spark, files.data_folder(output_dir), block_tokens=97
    )
    literal_tokenizer = Tokenizer.from_file(encoding.default_vocabulary())
    literal_tokenizer.encode_special_tokens = True
    expected = [
        (doc_id, len(reference_token_ids(literal_tokenizer, text)), True)
        for doc_id, text in rows
    ]
    joined_df = scanned_df.join(written_df, ["file", "ordinal"], "full")
    assert_rows_equal(joined_df.select("doc_id", "n_tokens", "terminated"), expected)


@side_by_side
@pytest.mark.parametrize("block_tokens", [1, 3, 100])
def test_separator_scan_handles_documents_spanning_blocks(
    spark, tmp_path, block_tokens
):
    contents = {
        "a": [9, 1, 1, 1, 1, 1, 1, 1, 9, 9, 2, 2],
        "b": [3, 3, 9],
        "c": [],
        "d": [4] * 7,
    }
    for name, ids in contents.items():
        np.array(ids, "<u4").tofile(tmp_path / name)
    scanned_df = token_counts.scan_separators(
        spark, str(tmp_path), 9, "<u4", block_tokens
    )
    expected_a = [(0, 0, 0, True), (1, 1, 7, True), (2, 9, 0, True), (3, 10, 2, False)]
    expected_others = [("b", 0, 0, 2, True), ("d", 0, 0, 7, False)]
    assert_rows_equal(
        scanned_df.drop("path"), [("a", *row) for row in expected_a] + expected_others
    )


@side_by_side
def test_rejects_truncated_files_and_unsafe_separators(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(b"abc")
    with pytest.raises(ValueError, match="whole number"):
        token_counts.scan_separators(spark, str(tmp_path))
    with pytest.raises(ValueError, match="ordinary text"):
        token_counts.write_flat_tokens(
            make_documents(spark, []), f"{tmp_path}/new", separator=0
        )
    with pytest.raises(FileExistsError):
        token_counts.write_flat_tokens(make_documents(spark, []), str(tmp_path))


@pytest.mark.parametrize(
    ("size", "n_symbols"),
    [(1, 1), (512, 1), (513, 2), (1024, 256), (3000, 257), (140_000, 90_000)],
)
def test_wavelet_matrix_queries_match_numpy(size, n_symbols):
    rng = np.random.default_rng(size)
    tokens = np.where(rng.random(size) < 0.1, 0, rng.integers(n_symbols, size=size)) * 3
    matrix = WaveletMatrix.build(tokens)
    assert len(matrix.planes) == int(np.ceil(np.log2(len(set(tokens)))))
    assert np.array_equal(matrix.decode(), tokens)
    positions = rng.integers(size, size=200)
    assert np.array_equal(matrix.access(positions), tokens[positions])
    for token in [0, 1, -1, tokens.max(), tokens.max() + 1, *tokens[positions[:5]]]:
        selected = [position for batch in matrix.select(token) for position in batch]
        assert selected == np.flatnonzero(tokens == token).tolist()
        for position in [0, size, *positions[:5]]:
            assert matrix.rank(token, position) == np.count_nonzero(
                tokens[:position] == token
            )


@side_by_side
def test_shards_support_reading_counting_and_locating_tokens(
    spark, tokenizer, tmp_path
):
    rows = [(-n, generate_text(n, 40 * n)) for n in range(30)] + make_edge_case_rows()
    shard_dir = f"{tmp_path}/shards"
    manifest_df = token_shards.write_shards(
        make_documents(spark, rows), shard_dir, shard_tokens=4000
    )
    assert manifest_df.count() > 5
    actual = (
        token_shards.read_documents(spark, shard_dir)
        .toArrow()
        .sort_by("start")
        .to_pylist()
    )
    expected = Counter(
        (doc_id, *reference_token_ids(tokenizer, text), 0) for doc_id, text in rows
    )
    assert Counter((row["doc_id"], *row["ids"]) for row in actual) == expected
    assert [row["doc_id"] for row in actual] == [
        *sorted(row[0] for row in rows[:-1]),
        None,
    ]

    corpus = [token for row in actual for token in row["ids"]]
    counts_df = token_shards.count_tokens(spark, shard_dir, [0, corpus[5], 50_000])
    assert_rows_equal(
        counts_df, [(token, corpus.count(token)) for token in (0, corpus[5], 50_000)]
    )
    assert_rows_equal(
        token_shards.read_range(spark, shard_dir, 900, 9000),
        [*enumerate(corpus)][900:9000],
    )
    expected_positions = [
        (row["start"] + offset, row["doc_id"], offset)
        for row in actual
        for offset, token in enumerate(row["ids"])
        if token == 0
    ]
    assert_rows_equal(token_shards.find_token(spark, shard_dir, 0), expected_positions)


@side_by_side
def test_sharded_tokens_query_returns_expected_offsets_and_checksums(
    strained, tokenizer, sample_data
):
    docs_df = read_corpus_table(strained, sample_data)
    expected = []
    start = 0
    for doc_id, text in as_tuples(docs_df.select("doc_id", "text")):
        ids = np.array([*reference_token_ids(tokenizer, text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows_equal(queries.sharded_tokens(strained, sample_data), expected)


@side_by_side
def test_empty_input_round_trips_to_no_rows(spark, tmp_path):
    token_counts.write_flat_tokens(make_documents(spark, []), f"{tmp_path}/flat")
    assert token_counts.scan_separators(spark, f"{tmp_path}/flat/data").collect() == []
    token_shards.write_shards(make_documents(spark, []), f"{tmp_path}/shards")
    assert token_shards.read_documents(spark, f"{tmp_path}/shards").collect() == []


@side_by_side
def test_rejects_corrupt_or_incomplete_shard_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        token_shards.read_documents(spark, str(tmp_path))
    token_shards.write_shards(
        make_documents(spark, [(1, generate_text(1, 5000))]), f"{tmp_path}/shards"
    )
    (shard,) = (tmp_path / "shards/data").iterdir()
    content = bytearray(shard.read_bytes())
    content[len(content) // 2] ^= 1  # Flip one bit to simulate corruption.
    shard.write_bytes(content)
    with pytest.raises(Exception, match="CRC"):
        token_shards.read_documents(spark, f"{tmp_path}/shards").collect()
