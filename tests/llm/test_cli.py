import random

import pytest
from pyspark.errors import AnalysisException

from smeltery.llm.cli import main
from smeltery.llm.pieces import decode_pieces
from smeltery.llm.queries import BYTE_LEVEL_TOKENIZER, SENTENCEPIECE_MODEL
from smeltery.llm.segments import get_tokenizer_path
from smeltery.llm.token_files import read_token_files
from tests.llm.conftest import write_tables
from tests.llm.support import random_text
from tests.support import column, rows


def test_cli_steps_convert_pages_to_token_ids(spark, tmp_path):
    rng = random.Random(15)
    text_a, text_b, text_c, item = (random_text(rng, 80) for _ in range(4))
    # The email address is synthetic test data.
    texts = [
        text_a,
        text_a,
        "too short",
        item,
        f"{text_b} ann@example.org",
        f"{text_c}:{text_a}",
    ]
    pages = [
        (n, f"http://Site.example/{n}", f"<nav>Menu</nav><p>{t}")
        for n, t in enumerate(texts)
    ]
    data_dir = write_tables(tmp_path, pages=pages, benchmark=[(1, item)])
    model_path = get_tokenizer_path(SENTENCEPIECE_MODEL)
    steps = [
        *zip(
            "archive unarchive extract quality near-dedup cut-bytes cut-words".split()
        ),
        ("cut-benchmark", f"{data_dir}/benchmark.parquet"),
        ("redact",),
        ("pieces", model_path),
        ("tokens", get_tokenizer_path(BYTE_LEVEL_TOKENIZER)),
    ]
    input_path = f"{data_dir}/pages.parquet"
    for command, *extra_args in steps:
        main([command, input_path, *extra_args, input_path := f"{data_dir}/{command}"])

    decoded_df = decode_pieces(spark.read.parquet(f"{data_dir}/pieces"), model_path)
    assert rows(decoded_df, "doc_id", "source", "decoded") == [
        (0, "site.example", text_a),
        (4, "site.example", f"{text_b} [EMAIL]"),
        (5, "site.example", f"{text_c}:"),
    ]
    assert column(read_token_files(spark, input_path), "doc_id") == [0, 4, 5]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(["redact", f"{data_dir}/quality", f"{data_dir}/redact"])
