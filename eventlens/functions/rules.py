"""The shop's business rules, as expressions over the columns of an event."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.functions.time import date_of

# The event types of the purchase funnel, in order, and their engagement scores.
VIEW = "view"
ADD_TO_CART = "add_to_cart"
PURCHASE = "purchase"
FUNNEL_STEPS = (VIEW, ADD_TO_CART, PURCHASE)
ENGAGEMENT_SCORES = {VIEW: 1, ADD_TO_CART: 2, PURCHASE: 3}

# Campaign discount as a fraction of the list price.
CAMPAIGN_DISCOUNT = 0.1

# Display names by payment method id.
PAYMENT_METHODS = {"1": "Credit Card", "2": "PayPal", "3": "Bank Transfer"}
UNKNOWN_PAYMENT_METHOD = "Unknown"


def translate(column: str, mapping: Mapping, default) -> Column:
    """Look up the column's value in `mapping`, returning `default` for unmapped values and null."""
    cases = None
    for key, value in mapping.items():
        add_case = F.when if cases is None else cases.when
        cases = add_case(F.col(column) == key, value)
    return F.lit(default) if cases is None else cases.otherwise(default)


def is_type(*event_types: str) -> Column:
    return F.col("event_type").isin(*event_types)


def time_of(event_type: str) -> Column:
    """Return the timestamp for events of the given type, otherwise null."""
    return F.when(is_type(event_type), F.col("event_timestamp"))


def event_date() -> Column:
    return date_of("event_timestamp").alias("event_date")


def all_not_null(*columns: str) -> Column:
    """Return true if all `columns` are non-null. Unlike `dropna`, this pushes down to Parquet."""
    return F.expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def engagement_score() -> Column:
    return translate("event_type", ENGAGEMENT_SCORES, 0)


def apply_campaign_discount(amount: Column) -> Column:
    """Apply the campaign discount to `amount` if the event has a campaign code."""
    return F.when(
        all_not_null("campaign_code"), amount * (1 - CAMPAIGN_DISCOUNT)
    ).otherwise(amount)


def payment_method(names: Mapping[str, str] = PAYMENT_METHODS) -> Column:
    """Look up the payment method name. Ids are compared as strings, so '01' does not match '1'."""
    names_by_id = {str(key): name for key, name in names.items()}
    return translate("payment_method_id", names_by_id, UNKNOWN_PAYMENT_METHOD)


def sum_or_zero(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def round_to_cents(total: Column) -> Column:
    """Round a sum to cents.

    Floating-point error is rounded off first so summation order cannot affect half-cent ties.
    """
    return F.round(F.round(total, 6), 2)


def purchase_count() -> Column:
    return F.count_if(is_type(PURCHASE))


def purchase_revenue() -> Column:
    """Sum a group's purchase amounts, ignoring amounts on other event types."""
    return sum_or_zero(F.when(is_type(PURCHASE), F.col("total_price")))


def session_total_columns() -> list[Column]:
    """Return aggregates for session value and cart items. Each is null if all its inputs are null."""
    cart_items = F.when(is_type(ADD_TO_CART), F.col("quantity")).otherwise(0)
    return [
        F.sum("total_price").alias("total_session_value"),
        F.sum(cart_items).alias("total_cart_items"),
    ]
