"""SentencePiece encoding and decoding of columns, using a weighted finite-state transducer."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from smeltery.llm.columns import make_batched_udf
from smeltery.llm.frames import with_struct_fields
from smeltery.llm.piece_model import compile_model
from smeltery.llm.piece_transducer import Transducer

_TEXT_BYTES_PER_BATCH = 2**21


def encode_pieces(
    df: DataFrame, model_path: str, *, text: str = "text", decode: bool = False
) -> DataFrame:
    """Add an ``ids`` column by encoding each text with the unigram or BPE model at ``model_path``.

    The ids match the SentencePiece library's output without BOS and EOS tokens. If ``decode`` is
    set, the same pass adds a ``decoded`` column with the round-tripped text. No shuffle is needed,
    and the broadcast tables are a small multiple of the model file's size.

    Rows are encoded independently, regardless of id. Null or empty text produces an empty list.
    Invalid UTF-8 bytes are treated as U+FFFD, and U+2581 as a space.
    """
    get_transducer = _broadcast_transducer(df.sparkSession, model_path)

    def encode_batch(texts: pa.Array) -> pa.Array:
        fields = {"ids": get_transducer().encode(texts)}
        if decode:
            fields["decoded"] = get_transducer().decode(fields["ids"])
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    schema = "ids array<int>, decoded string" if decode else "ids array<int>"
    return with_struct_fields(
        df, make_batched_udf(encode_batch, schema, _TEXT_BYTES_PER_BATCH)(text)
    )


def decode_pieces(df: DataFrame, model_path: str, *, ids: str = "ids") -> DataFrame:
    """Add a ``decoded`` column with the text decoded from each row's piece ids.

    Null or empty lists decode to an empty string. Control pieces are dropped, null and out-of-range
    ids are treated as the unknown piece, and each byte piece that is invalid UTF-8 becomes U+FFFD.
    """
    get_transducer = _broadcast_transducer(df.sparkSession, model_path)
    decoded_col = make_batched_udf(
        lambda piece_ids: get_transducer().decode(piece_ids), "string"
    )(ids)
    return df.withColumn("decoded", decoded_col)


def _broadcast_transducer(
    spark: SparkSession, model_path: str
) -> Callable[[], Transducer]:
    broadcast = spark.sparkContext.broadcast(
        {"tables": compile_model(Path(model_path).read_bytes())}
    )

    def get_transducer() -> Transducer:
        # Workers retain broadcast values, so the transducer and its caches are reused across tasks.
        if "transducer" not in broadcast.value:
            broadcast.value["transducer"] = Transducer(broadcast.value["tables"])
        return broadcast.value["transducer"]

    return get_transducer
