"""Test recommendations against a brute-force reference and held-out events."""

import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventlens.models.recommender import (
    PRIOR_PRODUCTS,
    Recommender,
    publish_recommendations,
)
from eventlens.operators.ranking import with_row_number
from eventlens.session import overridden
from eventlens.sources.tables import Shop
from tests.comparison import assert_same_rows, fetch_sql_rows
from tests.made_up_shop import GUEST, make_event, create_df

POPULARITY_HITS_SQL = """
WITH pairs AS (
    SELECT user_id, product_id, min(event_timestamp)
        > (SELECT max(event_timestamp) - INTERVAL 168 HOUR FROM customer_events) AS later
    FROM customer_events
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL
      AND event_type IN ('view', 'add_to_cart', 'purchase')
    GROUP BY 1, 2
), candidates AS (
    SELECT user_id, later,
           row_number() OVER (PARTITION BY user_id ORDER BY users DESC, product_id) AS place
    FROM (SELECT DISTINCT user_id FROM pairs WHERE NOT later)
    CROSS JOIN (SELECT product_id, count(*) AS users FROM pairs WHERE NOT later GROUP BY 1)
    LEFT JOIN pairs USING (user_id, product_id)
    WHERE later IS NOT FALSE
)
SELECT count(DISTINCT user_id), count(DISTINCT user_id) FILTER (place <= 10)
FROM candidates WHERE later
"""

MINUTES_PER_WEEK = 168 * 60


def test_recommendations_match_brute_force_scoring(any_spark, tmp_path):
    rng = random.Random(3)
    categories = {
        f"p{n}": rng.choice(["Books", "Toys", "shop", "", None]) for n in range(1_100)
    }
    weights = [1 / (n + 1) for n in range(len(categories))]
    pairs = {
        (f"u{rng.randrange(30)}", p)
        for p in rng.choices(list(categories), weights, k=900)
    }
    pairs |= {(GUEST, product) for product in list(categories)[3:]}
    rows = [
        make_event(user_id=user, product_id=p, category=categories[p])
        for user, p in sorted(pairs)
    ]
    rows += rows[:50] + [
        make_event(user_id=None),
        make_event(product_id=None),
        make_event("View", MINUTES_PER_WEEK),
    ]

    product_counts = Counter(product for _, product in pairs)
    category_counts = Counter(categories[product] for _, product in pairs)
    affinities = Counter(
        (user, categories[product])
        for user, product in pairs
        if categories[product] is not None
    )
    expected = []
    for user in {user for user, _ in pairs}:
        scores = {
            p: affinities[user, categories[p]]
            * (count / category_counts[categories[p]])
            + PRIOR_PRODUCTS * (count / len(pairs))
            for p, count in product_counts.items()
            if (user, p) not in pairs
        }
        top_products = sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))[
            :10
        ]
        expected += [(user, rank, *entry) for rank, entry in enumerate(top_products, 1)]

    events = create_df(any_spark, rows, "customer_events")
    recommendations = publish_recommendations(
        events, f"{tmp_path}/model", f"{tmp_path}/lists"
    )
    assert_same_rows(recommendations, expected)
    assert sum(row[0] == GUEST for row in expected) == 3
    assert_same_rows(
        Recommender.load(any_spark, f"{tmp_path}/model").recommend(), expected
    )


def test_training_excludes_holdout_week(spark, tmp_path):
    rows = [
        make_event(user_id="a", product_id="p1"),
        make_event(user_id="b", product_id="p2"),
        make_event(minutes=1, user_id="c", product_id="p3"),
        make_event(minutes=MINUTES_PER_WEEK, user_id="a", product_id="p2"),
    ]
    events = create_df(spark, rows, "customer_events")
    recommendations = publish_recommendations(
        events, f"{tmp_path}/model", f"{tmp_path}/lists"
    )
    assert_same_rows(recommendations, [("a", 1, "p2", 25.5), ("b", 1, "p1", 25.5)])
    assert [dtype for _, dtype in recommendations.dtypes] == [
        "string",
        "int",
        "string",
        "double",
    ]


def test_recommendations_outperform_popularity_baseline_on_holdout_week(
    spark, medium_tables, tmp_path
):
    events = Shop(spark, medium_tables).events
    publish_recommendations(events, f"{tmp_path}/model", f"{tmp_path}/lists")
    metrics = json.loads((tmp_path / "model" / "quality.json").read_text())
    baseline = (metrics["judged_users"], metrics["popularity_hits"])
    assert [baseline] == fetch_sql_rows(medium_tables, POPULARITY_HITS_SQL)
    assert metrics["hits"] > 1.1 * metrics["popularity_hits"]


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_row_numbers_are_consecutive_per_group_across_partitions(spark, partitions):
    df = spark.range(300).withColumn("kind", (F.col("id") >= 10).cast("int"))
    spark_conf = {
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, spark_conf):
        ranked_df = with_row_number(df, ["kind"], [F.desc("id")]).select("id", "place")
        assert_same_rows(
            ranked_df, [(n, (10 if n < 10 else 300) - n) for n in range(300)]
        )
