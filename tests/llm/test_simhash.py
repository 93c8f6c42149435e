import random
from itertools import pairwise

import pytest

from smeltery.llm.components import connected_components
from smeltery.llm.simhash import drop_near_duplicates, find_hamming_edges
from tests.llm import brute_force
from tests.llm.support import documents, random_text
from tests.support import create_df, rows


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def test_connected_components_label_chains_and_stars_with_min_node(spark):
    chain = random.Random(5).sample(range(-100, 100), 200)
    edges = [
        *pairwise(chain),
        *((2000, leaf) for leaf in range(1000, 2000)),
        (7000, 7000),
    ]
    actual = dict(
        rows(connected_components(create_df(spark, "a long, b long", *edges)))
    )
    assert actual == dict.fromkeys(range(-99, 100), -100) | dict.fromkeys(
        range(1001, 2001), 1000
    )


@pytest.mark.parametrize(
    ("distance", "limit"), [(1, 99), (2, 512), (2, 12), (3, 40), (5, 512)]
)
def test_hamming_edges_give_same_components_as_brute_force(spark, distance, limit):
    rng, fingerprints = random.Random(6), set()
    for bits in (range(64), range(0, 64, 3), range(32), range(40, 64)):
        base = rng.getrandbits(64)
        for _ in range(150):
            fingerprints.add(
                to_signed_int64(
                    base ^ sum(1 << b for b in rng.sample(bits, rng.randint(1, 5)))
                )
            )
    edges_df = find_hamming_edges(
        create_df(spark, "fingerprint long", *zip(fingerprints)), distance, limit
    )
    groups = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left, right in edges_df.collect():
        if groups[left] is not groups[right]:
            groups.update(dict.fromkeys(merged := groups[left] | groups[right], merged))
    assert groups == brute_force.components(fingerprints, distance)


def test_keeps_one_row_per_near_duplicate_group(spark):
    rng = random.Random(7)
    text = random_text(rng, 3000)
    unique_text = random_text(rng, 50)
    null_id_text = random_text(rng, 50)
    docs = [
        (4, text),
        (3, f"{text} end"),
        (3, f"{text} end"),
        (None, text),
        (9, unique_text),
    ]
    docs += [(None, null_id_text), (None, null_id_text), (2, None), (1, " ")]
    actual = rows(drop_near_duplicates(documents(spark, docs)))
    assert actual == [
        (None, null_id_text),
        (1, " "),
        (3, f"{text} end"),
        (9, unique_text),
    ]
