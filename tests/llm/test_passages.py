import os
import random
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventlens.llm.frames import SHARD_ITEMS_SETTING
from eventlens.llm.passages import remove_repeated_passages
from eventlens.llm.suffix_array import permuted_common_prefixes, suffix_array
from eventlens.session import overridden
from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    perturb_text,
    assign_random_ids,
)


def compute_brute_force_removals(texts: dict, window_size: int) -> dict:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        content = (texts[doc_id] or "").encode()
        windows = [
            content[start : start + window_size]
            for start in range(len(content) - window_size + 1)
        ]
        removal_mask = bytearray(len(content))
        for start, passage in enumerate(windows):
            if passage in seen:
                removal_mask[start : start + window_size] = [1] * window_size
        seen.update(windows)
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(content)), removal_mask.__getitem__
            )
            if is_removed
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        results[doc_id] = (
            len(content),
            [(run[0], run[-1] + 1) for run in runs],
            retained_bytes,
        )
    return results


def collect_removals(docs_df, window_size: int) -> dict:
    rows = remove_repeated_passages(docs_df, window_size).collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {
        row.doc_id: (row.n_bytes, list(map(tuple, row.removed)), row.kept)
        for row in rows
    }


@pytest.mark.parametrize(
    "session, window, shard",
    [("spark", 50, 2**20), ("spark", 9, 4000), ("crowded_spark", 50, 150)],
)
def test_removals_match_brute_force(request, session, window, shard):
    rng = random.Random(window)
    boilerplate = generate_text(rng, 6)
    original = generate_text(rng, 40)
    suffixes = [generate_text(rng, 5) for _ in range(25)]
    # The boilerplate alone is too short to fill a 50-byte window, so only the few documents
    # that also share a suffix contain a duplicate passage.
    texts = [
        f"{generate_text(rng, 2)} {boilerplate} {rng.choice(suffixes)}"
        for _ in range(50)
    ]
    texts += [perturb_text(rng, original, rng.randint(0, 3)) for _ in range(8)]
    texts += [
        "é" * 24,
        "é" * 25,
        "ê" + "é" * 40 + "è",
        "z" * 400,
        "z" * 60,
        generate_text(rng, 12) * 3,
    ]
    texts += [original[:30], original[30:70], *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    texts = assign_random_ids(rng, texts)
    spark = request.getfixturevalue(session)
    with overridden(spark, {SHARD_ITEMS_SETTING: str(shard)}):
        assert collect_removals(
            create_documents_df(spark, texts), window
        ) == compute_brute_force_removals(texts, window)


def test_handles_long_texts_duplicate_ids_and_column_name_collisions(spark):
    rng = random.Random(4)
    long_text = generate_text(rng, 60_000)
    texts = {
        1: long_text,
        2: perturb_text(rng, long_text, 40),
        3: "-" * 150_000,
        4: f"a{'-' * 90_000}b",
    }
    rows = [*texts.items(), (1, long_text), (3, None), (None, long_text)]
    docs_df = spark.createDataFrame(rows, ["doc_id", "text"])
    assert collect_removals(
        docs_df.selectExpr("*", "1 AS removed", "2 AS kept"), 50
    ) == compute_brute_force_removals(texts, 50)


def assert_suffix_and_lcp_arrays(text: bytes) -> None:
    suffix_order = suffix_array(text)
    assert suffix_order.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    adjacent_pairs = zip(suffix_order, [len(text), *suffix_order])
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]])) for a, b in adjacent_pairs
    ]
    assert (
        permuted_common_prefixes(text, suffix_order)[suffix_order].tolist()
        == expected_lcp
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([0, 1, 2]), max_size=30).map(bytes), st.integers(1, 6))
def test_suffix_array_handles_repetitive_bytes(pattern, num_repeats):
    assert_suffix_and_lcp_arrays(pattern * num_repeats)


def test_suffix_array_handles_recursion_with_large_alphabet():
    rng = random.Random(5)
    pattern = rng.randbytes(2500)
    assert_suffix_and_lcp_arrays(
        pattern + generate_text(rng, 300).encode() + pattern[100:]
    )
