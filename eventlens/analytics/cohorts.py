"""Cohort reports on user retention, revenue and churn.

Events are first aggregated to one row per user and day or week. The date range bounds each user's
row count, so per-user window partitions stay small even for a shared account.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.analytics.users import CHURN_INACTIVITY_PERIOD
from eventlens.functions.rules import all_not_null, purchase_count, purchase_revenue
from eventlens.functions.time import DAY, WEEK, date_of, week_start
from eventlens.operators.calendar import fill_time_spine, latest_time, build_time_spine


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Return the retention rate of each daily cohort by day offset."""
    return _build_cohort_table(events, date_of("event_timestamp"), DAY).selectExpr(
        "cohort AS cohort_date",
        "age AS day_offset",
        "cohort_size",
        "active_users",
        "active_users / cohort_size AS retention_rate",
    )


def cohort_revenue(events: DataFrame) -> DataFrame:
    """Return each weekly cohort's buyers, revenue and cumulative revenue per user by week offset."""
    return _build_cohort_table(events, week_start("event_timestamp"), WEEK).selectExpr(
        "cohort AS cohort_week",
        "age AS week_offset",
        "cohort_size",
        "buyers",
        "revenue",
        "sum(revenue) OVER (PARTITION BY cohort ORDER BY age) / cohort_size AS value_per_user",
    )


def _build_cohort_table(
    events: DataFrame, period_start: Column, period_length: timedelta
) -> DataFrame:
    """Build one row per cohort and `age` in periods, through the last period with a non-null user."""

    def cohort_age(period: Column | str) -> Column:
        return (F.datediff(period, "cohort") / period_length.days).cast("int")

    user_events = events.filter(all_not_null("user_id"))
    cohort_metrics = (
        user_events.groupBy("user_id", period_start.alias("period"))
        .agg(purchase_count().alias("purchases"), purchase_revenue().alias("revenue"))
        .withColumn("cohort", F.min("period").over(Window.partitionBy("user_id")))
        .groupBy("cohort", cohort_age("period").alias("active_age"))
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(F.col("purchases") > 0).alias("buyers"),
            F.sum("revenue").alias("revenue"),
        )
    )
    # Fill gaps by exploding each row over the empty periods before the cohort's next active period.
    cohort_window = Window.partitionBy("cohort").orderBy("active_age")
    last_period = user_events.agg(F.max(period_start)).scalar()
    exploded = cohort_metrics.withColumns(
        {
            "cohort_size": F.first("active_users").over(cohort_window),
            "last_age": F.coalesce(
                F.lead("active_age").over(cohort_window) - 1, cohort_age(last_period)
            ),
        }
    ).withColumn("age", F.explode(F.sequence("active_age", "last_age")))
    metric_cols = ["active_users", "buyers", "revenue"]
    zero_fill_exprs = {
        name: F.expr(f"IF(age = active_age, {name}, 0)") for name in metric_cols
    }
    return exploded.withColumns(zero_fill_exprs)


def weekly_user_lifecycle(events: DataFrame) -> DataFrame:
    """Count active (new, retained or returning) and lapsed users for each week."""
    user_events = events.filter(all_not_null("user_id"))
    week = week_start("event_timestamp")
    user_window = Window.partitionBy("user_id").orderBy("week")
    active_weeks = user_events.select("user_id", week.alias("week")).distinct()
    activity_gaps = active_weeks.withColumns(
        {
            "since_last": F.datediff("week", F.lag("week").over(user_window)),
            "until_next": F.datediff(F.lead("week").over(user_window), "week"),
        }
    )
    # Each active week also emits a row indicating whether the user lapses the following week.
    states = activity_gaps.selectExpr("""stack(2,
            week, CASE WHEN since_last IS NULL THEN 'new'
                       WHEN since_last = 7 THEN 'retained' ELSE 'returning' END,
            date_add(week, 7), IF(until_next = 7, NULL, 'lapsed')
        ) AS (week_start, state)""")
    weekly = states.groupBy("week_start").agg(
        F.count_if(F.col("state") != "lapsed").alias("active_users"),
        *[
            F.count_if(F.col("state") == state).alias(f"{state}_users")
            for state in ("new", "retained", "returning", "lapsed")
        ],
    )
    return fill_time_spine(
        build_time_spine(user_events, week, WEEK, "week_start"), weekly
    )


def survival_curve(
    events: DataFrame, inactivity_period: timedelta = CHURN_INACTIVITY_PERIOD
) -> DataFrame:
    """Compute the Kaplan-Meier curve of user lifetime in days; still-active users are censored."""
    is_churned = F.col("last") <= latest_time(events) - F.lit(inactivity_period)
    lifetimes = (
        events.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(
            F.min("event_timestamp").alias("first"),
            F.max("event_timestamp").alias("last"),
        )
        .withColumn("gone", is_churned)
        .groupBy(F.datediff(date_of("last"), date_of("first")).alias("lifetime_days"))
        .agg(
            F.count_if("gone").alias("churned"),
            F.count_if(~F.col("gone")).alias("censored"),
        )
    )
    # These windows are unpartitioned, but their input has only one row per day of history.
    longest_first = Window.orderBy(F.desc("lifetime_days"))
    at_risk = F.sum(F.col("churned") + F.col("censored")).over(longest_first)
    survival_rate = F.expr("(at_risk - churned) / at_risk")
    life_table = lifetimes.select(
        "lifetime_days", at_risk.alias("at_risk"), "churned", "censored"
    )
    return life_table.withColumn(
        "survival", F.product(survival_rate).over(Window.orderBy("lifetime_days"))
    )
