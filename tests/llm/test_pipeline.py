import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from eventlens.llm.frames import stored
from tests.llm.made_up_corpus import create_documents_df, generate_text, split_words

COPYRIGHT_NOTICE = "All rights are reserved by the owner of this page."
CONFLICTING_COLUMNS = (
    "kept",
    "size",
    "copies",
    "n_removed_lines",
    "component_id",
    "odd.name",
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return the input rows and each stage's output for a corpus with one test case per stage."""
    rng = random.Random(16)
    texts = {
        doc_id: "\n".join(generate_text(rng, 100) for _ in range(3))
        for doc_id in range(40)
    }
    texts |= {
        doc_id: f"{generate_text(rng, 80)}\n{COPYRIGHT_NOTICE}{'!' * (doc_id - 40)}"
        for doc_id in (40, 41)
    }
    texts |= {
        50: None,
        51: "too short",
        52: generate_text(rng, 400).replace(" ", " | "),
    }
    texts |= {
        60: texts[0],
        70: "\n".join(f"{line} indeed" for line in texts[1].split("\n")),
    }
    texts |= {80: texts[3].replace("\n", " ")}

    data_dir = str(tmp_path_factory.mktemp("corpus"))
    docs_df = create_documents_df(spark, texts)
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.range(20).selectExpr("id AS doc_id", "1 AS quality")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")

    duplicate_df = docs_df.filter("doc_id = 2")
    docs_df = docs_df.union(duplicate_df).union(
        duplicate_df.withColumn("doc_id", F.lit(None).cast("long"))
    )
    docs_df = docs_df.withColumns(
        {column: F.lit("mine") for column in CONFLICTING_COLUMNS}
    )
    rows_by_stage = {"input": docs_df.collect()}
    for name, stage in STAGES:
        docs_df = stored(stage(spark, docs_df, data_dir), name)
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage


@pytest.mark.parametrize(
    "before, stage, dropped",
    [
        ("input", "quality_rules", [50, 51, 52]),
        ("quality_rules", "line_dedup", [60, 70, 2, None]),
        ("line_dedup", "jaccard_join", [80]),
        ("source_mixing", "bpe_encoding", []),
    ],
)
def test_each_stage_drops_only_expected_documents(results, before, stage, dropped):
    input_counts, output_counts = (
        Counter(row.doc_id for row in results[name]) for name in (before, stage)
    )
    assert input_counts == output_counts + Counter(dropped)


def test_line_dedup_keeps_only_first_occurrence(results):
    assert [
        row.doc_id for row in results["line_dedup"] if COPYRIGHT_NOTICE in row.text
    ] == [40]
    assert all(row.n_chars == len(row.text) for row in results["line_dedup"])


def test_source_mixing_increases_word_count_by_50_percent(results):
    input_word_count, mixed_word_count = (
        sum(len(split_words(row.text)) for row in results[name])
        for name in ("jaccard_join", "source_mixing")
    )
    assert mixed_word_count == pytest.approx(1.5 * input_word_count, rel=0.03)
    assert max(Counter(row.doc_id for row in results["source_mixing"]).values()) == 2


def test_extra_columns_pass_through_despite_name_collisions(results):
    for name, _ in STAGES[:-1]:
        assert list(results[name][0].asDict()) == list(results["input"][0].asDict())
        assert {
            row[column] for row in results[name] for column in CONFLICTING_COLUMNS
        } == {"mine"}


def test_final_stage_outputs_packed_token_ids(results):
    assert all(
        len(row.packed_ids) == 4 * row.n_tokens > 0 for row in results["bpe_encoding"]
    )
