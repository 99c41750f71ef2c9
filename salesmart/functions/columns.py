"""Column expressions shared by every job: defaults, text matching, rounding and typing."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = "decimal(19,4)"
MONEY_SUM = "decimal(29,4)"

# Discount categories: the staging column and the promotion tag name that feeds it,
# in staging column order.
DISCOUNT_CATEGORIES: tuple[tuple[str, str], ...] = (
    ("rental_discount", "RentalDiscount"),
    ("wholesale_discount", "WholesaleDiscount"),
    ("loyalty_program_discount", "LoyaltyProgramDiscount"),
    ("off_invoice_discount_a", "OffInvoiceDiscountA"),
    ("trade_offer_discount", "TradeOfferDiscount"),
    ("other_channel_discount", "OtherChannelDiscount"),
    ("off_invoice_discount_b", "OffInvoiceDiscountB"),
    ("visibility_discount", "VisibilityDiscount"),
    ("off_invoice_discount_c", "OffInvoiceDiscountC"),
)
CATEGORY_COLUMNS: tuple[str, ...] = tuple(c for c, _ in DISCOUNT_CATEGORIES)

# A sale line, and later a staged sale row, counts only when its net amount is above this.
NOISE_THRESHOLD = Decimal("0.9")


def z(c: Column | str) -> Column:
    """NULL read as 0."""
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0))


def folded(c: Column | str) -> Column:
    """Text compared ignoring case and trailing spaces (leading spaces still count)."""
    return F.lower(F.rtrim(F.col(c) if isinstance(c, str) else c))


def is_word(c: Column | str, word: str) -> Column:
    """True when ``c`` equals ``word`` ignoring case and trailing spaces; NULL never matches."""
    return F.coalesce(folded(c) == F.lit(word.lower()), F.lit(False))


def is_settled(c: Column | str = "status") -> Column:
    return is_word(c, "Settled")


def above_noise(c: Column | str = "net_amount") -> Column:
    """Strictly above the noise threshold; NULL is not."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col > F.lit(NOISE_THRESHOLD), F.lit(False))


def typed_null(type_name: str) -> Column:
    return F.lit(None).cast(type_name)


def zero(type_name: str = MONEY) -> Column:
    return F.lit(0).cast(type_name)


def prorated(amount: Column, weight: Column, total: Column) -> Column:
    """``amount * weight / total`` rounded half away from zero to 4 places.

    The amount is narrowed to decimal(19,4) first so that the quotient keeps 12
    places before the final rounding. A NULL or zero total, or a NULL weight,
    gives a share of 0.
    """
    share = (amount.cast(MONEY) * weight.cast("decimal(10,0)")) / total.cast("decimal(20,0)")
    defined = weight.isNotNull() & total.isNotNull() & (total != 0)
    return F.when(defined, F.round(share, 4)).otherwise(F.lit(0)).cast(MONEY)


def ntz_literal(value: datetime) -> Column:
    """A wall-clock timestamp literal, independent of the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Selects the schema's columns by name, in its order, cast to its types."""
    return df.selectExpr(
        *[f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields]
    )


def z_sql(c: str) -> str:
    """SQL text for ``c`` with NULL read as 0."""
    return f"coalesce({c}, 0)"


def prorated_sql(amount: str, weight: str = "pieces_delivered", total: str = "line_pieces") -> str:
    """SQL text of ``prorated``: amount × weight / total, half away from zero to 4 places, else 0."""
    share = (
        f"CAST({amount} AS decimal(19,4)) * CAST({weight} AS decimal(10,0)) / CAST({total} AS decimal(20,0))"
    )
    return (
        f"CAST(CASE WHEN {weight} IS NOT NULL AND {total} IS NOT NULL AND {total} <> 0 "
        f"THEN round({share}, 4) ELSE 0 END AS {MONEY})"
    )
