"""Physical plan tests: row-wise operators must not shuffle document text."""

import numpy as np
import pytest

from eventlens.llm import bpe, queries
from eventlens.llm.mixing import plan_mix, replicate_rows
from eventlens.llm.pages import extract_main_text
from eventlens.llm.quality import score_quality

OPERATORS = {
    "quality": lambda df, _: score_quality(df, np.zeros(8)).filter("kept"),
    "mixing": lambda df, _: replicate_rows(plan_mix(df, {"src1": 1})),
    "pages": lambda df, _: extract_main_text(df.selectExpr("text AS html")).filter(
        "text <> ''"
    ),
    "tokens": lambda df, path: bpe.round_trip(df, bpe.Vocabulary.load(path)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_plan_has_one_scan_one_python_eval_and_no_shuffle(
    spark, small_tables, vocabulary_path, name
):
    result_df = OPERATORS[name](
        queries.read_table(spark, small_tables, "documents"), vocabulary_path
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == plan.count("FileScan") == 1
    assert plan.count("Exchange") == plan.count("BroadcastExchange")
