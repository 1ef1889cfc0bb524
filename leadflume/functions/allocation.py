"""Product attribution for events, and contract values for deals.

Allocation has two steps. A credit rule maps the stated product to a single product (which receives the full amount),
to "Not Specified" (the amount is split) or to null (the amount cannot be allocated). `product_values` then converts
that credit into one value per product. Counts, visits and revenue each have their own credit rule:

    stated product         counts    visits    revenue
    Team                   Team      Team      Team
    Not Specified          split     split     split
    null                   split     split     null
    team, Team;Share       split     null      Team
    Share;Meet             split     null      Meet
    Mailbox                split     null      null
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadflume.functions.numbers import AMOUNT_TYPE, zero_if_null
from leadflume.functions.text import map_first_match, find_first_match
from leadflume.rules import PAID_CHANNEL, PRODUCTS, UNSPECIFIED, Rules


def count_credit(product: Column) -> Column:
    """Return the credit for a lead, opportunity, tour or win. Anything but an exact product name is split."""
    return F.when(product.isin(*PRODUCTS), product).otherwise(UNSPECIFIED)


def visit_credit(product: Column) -> Column:
    """Return the credit for web visitors. A null product is split, and an unrecognized one is left unallocated."""
    return F.when(product.isNull(), UNSPECIFIED).when(
        product.isin(*PRODUCTS, UNSPECIFIED), product
    )


def revenue_credit(product: Column, rules: Rules) -> Column:
    """Return the credit for revenue: the highest-precedence matching product. Only "Not Specified" is split."""
    return F.when(product == UNSPECIFIED, product).otherwise(
        find_first_match(product, rules.revenue_precedence)
    )


def product_values(amount: Column, credit: Column, rules: Rules) -> dict[str, Column]:
    """Return each product's share of `amount`. A null `credit` gives nulls, so unallocated amounts can be audited."""
    is_split = credit == UNSPECIFIED
    is_allocated = credit.isNotNull()
    return {
        product: F.when(credit == product, amount)
        .when(is_split, (amount * rules.split[product]).cast(AMOUNT_TYPE))
        .when(is_allocated, 0)
        for product in PRODUCTS
    }


def default_term(product: Column, rules: Rules) -> Column:
    """Return the product's default lease term in months, or null if it has none."""
    return map_first_match(product, rules.default_terms)


def lease_months(lease_term: Column, product: Column, rules: Rules) -> Column:
    """Return the lease term, falling back to the product's default."""
    return F.coalesce(lease_term, default_term(product, rules))


def contract_value(
    monthly_amount: Column, lease_term: Column, product: Column, rules: Rules
) -> Column:
    """Return the monthly amount multiplied by the lease term, or 0 if either is unknown."""
    return zero_if_null(monthly_amount * lease_months(lease_term, product, rules)).cast(
        AMOUNT_TYPE
    )


def paid_flag(digital_channel: Column) -> Column:
    """Return 1 for the paid channel, 0 for any other channel, and null for a null channel."""
    return (digital_channel == PAID_CHANNEL).cast("int")
