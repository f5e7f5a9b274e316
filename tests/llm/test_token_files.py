from __future__ import annotations

import io
import shutil

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from adtally.llm.plane_format import PlaneLayout, PlaneReader, PlaneWriter
from adtally.llm.support.vocabularies import load_vocabularies, vocabulary_path
from adtally.llm.token_files import EncodingConfig, read_token_files, write_token_files
from tests.llm.corpus import make_edge_case_documents, table


def load_test_tokenizer(name: str, match_special_tokens: bool = False) -> Tokenizer:
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    tokenizer.encode_special_tokens = not match_special_tokens
    return tokenizer


def serialize_tokens(ids: np.ndarray, layout: PlaneLayout) -> bytes:
    buffer = io.BytesIO()
    writer = PlaneWriter(buffer, layout)
    for doc_id, token_ids in enumerate(np.array_split(ids, 3)):
        writer.append(np.array([[doc_id, 0, len(token_ids)]]), token_ids)
    writer.finish()
    return buffer.getvalue()


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize(
    ("id_bits", "count"), [(1, 0), (9, 100), (16, 301), (32, 1000)]
)
def test_token_id_ranges_round_trip(plane_bits, id_bits, count):
    ids = np.random.default_rng(1).integers(0, 2**id_bits, count, np.uint32)
    reader = PlaneReader(
        io.BytesIO(serialize_tokens(ids, PlaneLayout(id_bits, plane_bits, 100)))
    )
    assert reader.documents[:, 2].sum() == reader.n_ids == count
    for start, stop in ((0, count), (count // 3, count // 2), (count, count)):
        assert reader.ids(start, stop).tolist() == ids[start:stop].tolist()


def test_planes_compress_better_than_raw_ids():
    ids = np.random.default_rng(1).zipf(1.1, 200_000).astype(np.uint32) % 49_408
    assert len(serialize_tokens(ids, PlaneLayout(16, 8, 1 << 16))) < 0.9 * len(
        zstandard.compress(ids.tobytes())
    )


def test_corruption_is_detected_and_isolated_to_one_chunk():
    ids = np.arange(1000, dtype=np.uint32)
    # Deliberately corrupt one byte in the first chunk.
    content = bytearray(serialize_tokens(ids, PlaneLayout(16, 8, 100)))
    content[20] ^= 0xFF
    reader = PlaneReader(io.BytesIO(content))
    assert reader.ids(100, 1000).tolist() == ids[100:].tolist()
    with pytest.raises(zstandard.ZstdError):
        reader.ids(0, 1)
    with pytest.raises(ValueError, match="no complete file"):
        PlaneReader(io.BytesIO(content[:-1]))


def test_per_word_encoding_matches_full_text_encoding(monkeypatch):
    tokenizer = load_test_tokenizer("word_bpe_49k.json")
    (vocabulary,) = load_vocabularies(vocabulary_path("word_bpe_49k.json"))
    monkeypatch.setattr(vocabulary, "most_words", 20)

    @settings(database=None, deadline=None, derandomize=True, max_examples=300)
    @given(st.text() | st.text("aΣİ's1.̸́  \x1c\x85 \t\n\x0b\x0c\r<"))
    def check_encoding(text):
        ids, _ = vocabulary.encode_texts(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids

    check_encoding()


@pytest.mark.parametrize(
    ("name", "match_special", "plane_bits"),
    [("word_bpe_49k.json", True, 8), ("byte_bpe_50k.json", False, 1)],
)
def test_token_files_contain_all_documents_in_order(
    spark, tmp_path, name, match_special, plane_bits
):
    def sort_key(row: tuple) -> tuple:
        text_hash = xxhash.xxh64_digest((row[1] or "").encode(), 42)
        return row[0] is None, row[0] or 0, int.from_bytes(text_hash, signed=True)

    tokenizer = load_test_tokenizer(name, match_special)
    expected = []
    start = 0
    for doc_id, text, *_ in sorted(make_edge_case_documents(), key=sort_key):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)

    size_options = {"plane_bits": plane_bits, "block_ids": 500, "file_ids": 1000}
    config = EncodingConfig(vocabulary_path(name), 1, match_special, **size_options)
    docs = table(spark, "documents", make_edge_case_documents())
    assert write_token_files(docs, str(tmp_path), config).count() > 5
    shutil.copy(
        next(tmp_path.glob("*.planes")), tmp_path / "part-of-a-lost-attempt.planes"
    )

    def read_sorted_rows(*bounds: int) -> list[tuple]:
        rows = read_token_files(spark, str(tmp_path), *bounds).collect()
        return sorted(map(tuple, rows), key=lambda row: row[1])

    assert read_sorted_rows() == expected
    assert read_sorted_rows(expected[3][1], expected[20][1]) == expected[3:20]
