"""Test built-in queries against reference SQL on typical and edge-case data, and on empty input."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from eventlens.llm import queries
from eventlens.llm.__main__ import QUERIES as COMMANDS
from eventlens.llm.command import run_from_command_line
from tests.comparison import assert_same_rows
from tests.llm.made_up_corpus import EDGE_CASE_TEXTS, generate_text, perturb_text
from tests.side_by_side import start_cases

TABLES = ("documents", "embeddings", "pages", "labels", "conversations")
SQL_BY_QUERY = {
    "near_duplicate_classes": "near_duplicate_classes",
    "repeated_passages": "repeated_passages",
    "embedding_duplicates": "embedding_duplicates",
    "source_mix": "document_and_source_sizes",
    "quality_verdicts": "base_quality_measures",
}
WITHOUT_SQL = ("toxicity_scores", "page_texts", "deduplicated_lines", "document_tokens")
QUERIES = {name: getattr(queries, name) for name in (*SQL_BY_QUERY, *WITHOUT_SQL)} | {
    "pipeline": corpus_pipeline.run,
    "conversation_digests": lambda spark, data_dir: queries.conversation_digests(
        queries.read_table(spark, data_dir, "conversations")
    ),
}


def generate_edge_case_rows() -> dict[str, list[dict]]:
    rng = random.Random(15)
    original = generate_text(rng, 90)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(perturb_text(rng, original, num_edits) for num_edits in (0, 0, 1, 2, 9)),
    ]
    vectors = [
        None,
        [0, 0],
        [1, None],
        [1, 1],
        [1, 1],
        [1, 1.1],
        [1, -1],
        [float("nan"), 1],
    ] * 2
    return {
        "documents": [
            {"doc_id": doc_id, "text": text, "source": [None, "a", "b"][doc_id % 3]}
            for doc_id, text in enumerate(texts)
        ],
        "embeddings": [
            {"vec_id": vec_id, "embedding": vector, "label": 1 if vec_id < 12 else None}
            for vec_id, vector in enumerate(vectors)
        ],
        "labels": [{"doc_id": 0, "quality": 1}, {"doc_id": 1}],
    }


@pytest.fixture(scope="module")
def outcomes(request, spark, crowded_spark, small_tables, tmp_path_factory):
    def write_tables(rows_by_table: dict[str, list[dict]]) -> str:
        data_dir = tmp_path_factory.mktemp("corpus")
        for table_name in TABLES:
            schema = pq.read_schema(f"{small_tables}/{table_name}.parquet")
            table = pa.Table.from_pylist(rows_by_table.get(table_name, []), schema)
            pq.write_table(table, f"{data_dir}/{table_name}.parquet")
        return str(data_dir)

    scenarios = {
        "typical": (spark, small_tables),
        "odd": (crowded_spark, write_tables(generate_edge_case_rows())),
        "empty": (spark, write_tables({})),
    }

    def check_query(scenario: str, query_name: str) -> None:
        session, data_dir = scenarios[scenario]
        result_df = QUERIES[query_name](session, data_dir)
        if scenario == "empty":
            assert result_df.collect() == []
            return
        with duckdb.connect() as connection:
            for table_name in TABLES:
                connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                    table_name
                )
            expected = connection.sql(queries.expected_sql(SQL_BY_QUERY[query_name]))
            assert result_df.columns[: len(expected.columns)] == expected.columns
            assert_same_rows(result_df.select(expected.columns), expected.fetchall())

    yield from start_cases(request, check_query)


CASES = [(scenario, name) for scenario in ("typical", "odd") for name in SQL_BY_QUERY]


@pytest.mark.parametrize(
    "case", [*(("empty", name) for name in QUERIES), *CASES], ids="-".join
)
def test_query_returns_expected_rows(outcomes, case):
    outcomes[case].result()


def test_cli_writes_one_example_per_reply(spark, small_tables, tmp_path):
    output_path = f"{tmp_path}/examples"
    run_from_command_line(
        COMMANDS, ["chat_examples", "--data", small_tables, "--output", output_path]
    )
    replies_df = queries.read_table(spark, small_tables, "conversations").filter(
        "role = 'assistant'"
    )
    assert spark.read.parquet(output_path).count() == replies_df.count()
