import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from smeltery.llm import segments
from smeltery.llm.json_tokenizer import load_encoder
from smeltery.llm.plane_format import (
    DOCUMENT_DTYPE,
    PlaneReader,
    PlaneWriter,
    to_planes,
)
from smeltery.llm.segments import get_tokenizer_path
from smeltery.llm.token_files import read_token_files, write_token_files
from tests.llm.support import edge_case_texts, documents, random_text
from tests.support import rows


def build_plane_file(ids, plane_bits):
    stream = pa.BufferOutputStream()
    writer = PlaneWriter(stream, chunk_ids=100, plane_bits=plane_bits, level=1)
    for batch in np.array_split(ids, 7):
        writer.add(np.array([(1, True, len(batch))], DOCUMENT_DTYPE), batch)
    assert writer.finish() == (7, len(ids))
    return stream.getvalue().to_pybytes()


def test_to_planes_splits_ids_into_byte_or_bit_planes():
    ids = np.array([0x0102, 0x0303])
    assert to_planes(ids, 8).tolist() == [[2, 3], [1, 3], [0, 0], [0, 0]]
    assert to_planes(ids, 1)[:3].tolist() == [[0b0100_0000], [0b1100_0000], [0]]


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_range_reads_return_written_ids(plane_bits):
    ids = np.random.default_rng(10).integers(2**32, size=1_003)
    reader = PlaneReader(pa.BufferReader(build_plane_file(ids, plane_bits)))
    for start, end in [(0, 1_003), (0, 0), (99, 101), (100, 200), (1_002, 1_003)]:
        assert reader.read(start, end).tolist() == ids[start:end].tolist()


def test_corruption_is_detected_and_isolated_to_one_chunk():
    # The file is deliberately corrupted for the test.
    data = bytearray(build_plane_file(np.arange(1_000), 8))
    data[30] ^= 1
    reader = PlaneReader(pa.BufferReader(bytes(data)))
    assert reader.read(500, 502).tolist() == [500, 501]
    with pytest.raises(zstandard.ZstdError):
        reader.read(0, 1)
    with pytest.raises(ValueError, match="not a complete file"):
        PlaneReader(pa.BufferReader(bytes(data[:-1])))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_segment_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(segments, "_REMEMBERED_BYTES", 60_000)
    reference = Tokenizer.from_file(get_tokenizer_path(name))
    encode = load_encoder(Path(get_tokenizer_path(name)).read_text("utf-8"))
    for seed in range(5):
        texts = edge_case_texts(random.Random(seed), 800)
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encode(pa.array(texts)).to_pylist() == expected


def test_documents_are_sorted_by_id_across_files(spark, tmp_path, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(11)
    path = get_tokenizer_path("byte_bpe_50k.json")
    docs = [
        (doc_id, random_text(rng, doc_id % 40))
        for doc_id in rng.sample(range(500), 200)
    ]
    df = documents(spark, docs)
    manifest_df = write_token_files(
        df, str(tmp_path), path, end_id=9, chunk_ids=64, plane_bits=1
    )
    assert manifest_df.count() == len(list(tmp_path.glob("*.tokens"))) > 1

    reference = Tokenizer.from_file(path)
    expected = []
    start = 0
    for doc_id, text in sorted(docs):
        ids = [*reference.encode(text).ids, 9]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)
    assert rows(read_token_files(spark, str(tmp_path))) == expected
