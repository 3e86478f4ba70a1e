import hashlib
import json
import random
import struct
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from eventlens.llm import queries
from eventlens.llm.bpe import Vocabulary, decode, encode
from tests.comparison import assert_same_rows
from tests.llm.made_up_corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text


@pytest.fixture(scope="module")
def library(vocabulary_path):
    return Tokenizer.from_file(vocabulary_path)


@pytest.fixture(scope="module")
def vocabulary(vocabulary_path):
    return Vocabulary.load(vocabulary_path)


def test_encode_and_decode_match_tokenizers_library(spark, library, vocabulary):
    rng = random.Random(9)
    fragments = [
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "'s",
        "'LL",
        "'",
        "a",
        "aa",
        "Σ",
    ]
    fragments += [
        " ",
        "\n",
        "\x85",
        "\xa0",
        "́",
        "12",
        "½",
        "!",
        "...",
        "</w>",
        "İ",
        "ß",
        "가",
    ]
    code_points = [*range(0xD800), *rng.sample(range(0xE000, 0x32000), 5000)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 100_001,
        "!" * 77,
        "ab" * 500,
        generate_text(rng, 100_000),
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(1500)
    ]
    texts.append(" ".join(f"a{chr(code_point)}B" for code_point in code_points))
    docs_df = create_documents_df(spark, texts).selectExpr(
        "*", "'old' AS token_ids", "'mine' AS computed"
    )
    rows = decode(encode(docs_df, vocabulary), vocabulary).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        expected_ids = library.encode(text or "", add_special_tokens=False).ids
        assert (row.token_ids, row.computed) == (expected_ids, "mine"), repr(text)[:80]
        assert row.decoded == library.decode(expected_ids, skip_special_tokens=False)


def test_decode_skips_unknown_token_ids(spark, library, vocabulary):
    token_ids = [320, None, -1, 10**6, 49407]
    tokens_df = spark.createDataFrame([(token_ids,), (None,)], "token_ids array<int>")
    decoded = [row.decoded for row in decode(tokens_df, vocabulary).collect()]
    assert decoded == [library.decode([320, 49407], skip_special_tokens=False), ""]


def test_document_digests_match_tokenizers_library(spark, small_tables, library):
    expected = []
    for row in queries.read_table(spark, small_tables, "documents").collect():
        token_ids = library.encode(row.text, add_special_tokens=False).ids
        decoded = library.decode(token_ids, skip_special_tokens=False).encode()
        digests = (
            hashlib.sha256(data)
            for data in (struct.pack(f"<{len(token_ids)}I", *token_ids), decoded)
        )
        expected.append(
            (row.doc_id, len(token_ids), *(digest.hexdigest() for digest in digests))
        )
    assert_same_rows(queries.document_tokens(spark, small_tables), expected)


def test_load_rejects_unsupported_vocabulary(vocabulary_path, tmp_path):
    tokenizer_config = json.loads(Path(vocabulary_path).read_text(encoding="utf-8"))
    (tmp_path / "cased.json").write_text(
        json.dumps(tokenizer_config | {"normalizer": None})
    )
    with pytest.raises(ValueError, match="not a lower-casing"):
        Vocabulary.load(tmp_path / "cased.json")
