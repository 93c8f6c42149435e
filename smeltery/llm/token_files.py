"""Storage of a corpus as one token id sequence, in compressed plane files with a manifest."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, spark_partition_id, xxhash64

from smeltery.llm.arrays import (
    counts_to_offsets,
    flatten_lists,
    build_list_array,
    iter_batch_slices,
    get_lengths,
)
from smeltery.llm.files import create_output_dir, write_task_file
from smeltery.llm.frames import store
from smeltery.llm.json_tokenizer import load_encoder
from smeltery.llm.plane_format import (
    DOCUMENT_DTYPE,
    PLANE_BITS,
    PlaneReader,
    PlaneWriter,
)
from smeltery.llm.texts import split_bytes
from smeltery.sources.datasets import escape_glob_path
from smeltery.sources.task_files import open_file
from smeltery.storage.filesystem import qualify_path

_MANIFEST_NAME = "manifest"
_MANIFEST_SCHEMA = "file string, n_docs long, n_tokens long"
_TEXT_BYTES_PER_BATCH = 3 * 2**20
_IDS_PER_BATCH = 2**20


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    *,
    end_id: int = 0,
    key: str = "doc_id",
    text: str = "text",
    chunk_ids: int = 2**16,
    plane_bits: int = 8,
    compression_level: int = 1,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and write the token ids in document id order.

    ``tokenizer_path`` is a ``tokenizers`` library file. ``output_dir`` must be new or empty and
    shared by all executors. Each shuffle partition is written as one file in the layout of
    :mod:`smeltery.llm.plane_format`. The manifest is written last and returned. It lists each
    ``file`` with its ``n_docs``, ``n_tokens`` and ``start`` offset in the global token sequence.

    A null or empty text produces only ``end_id``. Document ids are integers, and null ids sort
    last. Rows with duplicate ids are all written, ordered by text hash. Empty input produces an
    empty manifest. Other columns are ignored.
    """
    if plane_bits not in PLANE_BITS or chunk_ids < 1:
        raise ValueError("a plane has 1 or 8 bits, and a chunk at least one id")
    spark = docs.sparkSession
    tokenizer_bc = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )
    output_dir = create_output_dir(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        # Workers cache broadcast values, so the encoder and its state are reused across tasks.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = load_encoder(
                tokenizer_bc.value["definition"]
            )

        def write(stream: pa.NativeFile) -> tuple[int, int]:
            writer = PlaneWriter(stream, chunk_ids, plane_bits, compression_level)
            for batch in chain([first_batch], batches):
                for batch_slice in iter_batch_slices(
                    get_lengths(batch["text"]), _TEXT_BYTES_PER_BATCH
                ):
                    encoded = tokenizer_bc.value["encoder"](batch["text"][batch_slice])
                    writer.add(
                        *_append_end_ids(batch["id"][batch_slice], encoded, end_id)
                    )
            return writer.finish()

        file_name, (n_docs, n_tokens) = write_task_file(output_dir, ".tokens", write)
        yield pa.record_batch(
            {"file": [file_name], "n_docs": [n_docs], "n_tokens": [n_tokens]}
        )

    rows = docs.select(
        col(key).cast("long").alias("id"),
        make_valid_utf8(text).alias("text"),
        xxhash64(text).alias("content"),
        # The last sort key limits skew by letting many identical rows be split across files.
        spark_partition_id().alias("origin"),
    )
    sorted_rows = rows.orderBy(col("id").asc_nulls_last(), "content", "origin").select(
        "id", "text"
    )
    files = store(
        sorted_rows.mapInArrow(write_partition, _MANIFEST_SCHEMA), "token_files"
    )
    start = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    files.withColumn("start", start).write.parquet(f"{output_dir}/{_MANIFEST_NAME}")
    return read_manifest(spark, output_dir)


def read_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per file that :func:`write_token_files` wrote to ``input_dir``."""
    return spark.read.parquet(escape_glob_path(f"{input_dir}/{_MANIFEST_NAME}"))


def read_token_files(
    spark: SparkSession, input_dir: str, *, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and token ``ids``.

    The token ids include the end id. They are returned as an array or, if ``packed`` is set, as one
    binary value of little-endian unsigned 32-bit integers. A corrupt file fails the read.
    """
    input_dir = qualify_path(spark, input_dir)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{input_dir}/{entry['file']}") as file:
                yield from _iter_document_batches(
                    PlaneReader(file), entry["start"], packed
                )

    manifest = read_manifest(spark, input_dir).select("file", "start")
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(read_files, schema)


def _append_end_ids(doc_ids: pa.Array, encoded: pa.ListArray, end_id: int):
    documents = np.zeros(len(doc_ids), DOCUMENT_DTYPE)
    documents["id"] = doc_ids.fill_null(0).to_numpy()
    documents["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    documents["n_tokens"] = get_lengths(encoded) + 1
    return documents, np.insert(
        flatten_lists(encoded), np.cumsum(get_lengths(encoded)), end_id
    )


def _iter_document_batches(
    reader: PlaneReader, start: int, packed: bool
) -> Iterator[pa.RecordBatch]:
    documents = reader.documents()
    offsets = counts_to_offsets(documents["n_tokens"])
    for batch_slice in iter_batch_slices(documents["n_tokens"], _IDS_PER_BATCH):
        token_ids = reader.read(offsets[batch_slice.start], offsets[batch_slice.stop])
        counts = documents["n_tokens"][batch_slice].copy()
        if packed:
            doc_tokens = split_bytes(
                token_ids.tobytes(), 4 * counts_to_offsets(counts)
            ).cast(pa.binary())
        else:
            doc_tokens = build_list_array(
                counts_to_offsets(counts), token_ids.astype(np.int32)
            )
        doc_ids = pa.array(
            documents["id"][batch_slice].copy(), mask=~documents["has_id"][batch_slice]
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": start + offsets[batch_slice],
                "n_tokens": counts,
                "ids": doc_tokens,
            }
        )
