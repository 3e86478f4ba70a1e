"""Synthetic test documents and brute-force reference implementations."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "one two",
    "Één twee drie\x00vier\x1cvijf",
    "İΣ ΑΣ é 👩‍👩‍👧 漢字 ǅ ﬁ",
    "a b c a b c\n\na b c\n \n \na b c\r\n#*$%&|<>",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi né su ter an ß ou"
) -> str:
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def perturb_text(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, texts: Iterable[str | None] | dict
) -> DataFrame:
    """Create a documents DataFrame with a mix of sources, including null.

    Document IDs are the keys of `texts` if it is a dict, or sequential from 0 otherwise.
    """
    id_text_pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    sources = ["web", "web", "books", None]
    rows = [
        (doc_id, text, "xx", sources[doc_id % 4], len(text or ""))
        for doc_id, text in id_text_pairs
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA)


def assign_random_ids(rng: random.Random, texts: list) -> dict:
    """Key the texts by shuffled IDs, including negative values and the int64 bounds."""
    ids = [-(2**63), 2**63 - 1, *range(-5, len(texts) - 7)]
    rng.shuffle(ids)
    return dict(zip(ids, texts, strict=True))


def find_connected_components(
    node_ids: Iterable[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    components = {node_id: {node_id} for node_id in node_ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node_id: min(component) for node_id, component in components.items()}
