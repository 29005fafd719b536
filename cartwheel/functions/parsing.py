"""Column expressions that turn dirty export text into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen and never leave the JVM. None of them throws under ANSI mode: bad
input becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction, blanks around.
PLAIN_DECIMAL_PATTERN = r"^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$"

# Order times as exported: date, blank or 'T', time; validity is checked separately.
ORDER_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"

# One item line: optional blanks, a non-empty name (shortest prefix), blanks,
# 'x' in any case, optional blanks, the quantity digits, optional blanks.
ITEM_LINE_PATTERN = r"(?i)^\s*(.+?)\s+x\s*([0-9]+)\s*$"

# Line breaks inside a multi-line cell.
LINE_BREAK_PATTERN = r"\r?\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_decimal(c: Column | str) -> Column:
    """Text that is a plain decimal number as DOUBLE, anything else NULL."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL_PATTERN),
                  F.regexp_extract(c, PLAIN_DECIMAL_PATTERN, 1).cast("double"))


def plain_decimal_or_zero(c: Column | str) -> Column:
    """Like :func:`plain_decimal` with NULL replaced by 0."""
    return F.coalesce(plain_decimal(c), F.lit(0.0))


def order_time(c: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-ddTHH:mm:ss' as a zone-less timestamp.

    The text must name a real calendar instant (no month 13, no Feb 30, no
    hour 24, no second 60); otherwise the result is NULL. The value is built
    from its parts as TIMESTAMP_NTZ, so the session time zone never shifts it.
    """
    c = _col(c)

    def part(start: int, length: int) -> Column:
        return F.substring(c, start, length).cast("int")

    seconds = part(18, 2)
    return F.when(
        c.rlike(ORDER_TIME_PATTERN) & (seconds < 60),
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2),
                                 part(12, 2), part(15, 2), seconds),
    )


def completed_flag(status: Column | str) -> Column:
    """lower(status) equals 'completed' exactly (no trimming); NULL is false."""
    return F.coalesce(F.lower(_col(status)) == F.lit("completed"), F.lit(False))


def customer_key(link_id: Column | str, customer_id: Column | str) -> Column:
    """First non-empty of trim(link id), trim(customer id), else ''."""
    return F.coalesce(F.nullif(F.trim(_col(link_id)), F.lit("")),
                      F.nullif(F.trim(_col(customer_id)), F.lit("")),
                      F.lit(""))


def clean_postcode(c: Column | str) -> Column:
    """Trimmed postcode, first 10 characters; '' becomes NULL."""
    return F.nullif(F.substring(F.trim(_col(c)), 1, 10), F.lit(""))


def item_lines(line_items: Column | str) -> Column:
    """ARRAY<STRUCT<product_name, quantity>> of the item lines of a text block.

    The block is split at line breaks; lines that do not look like
    'Name x 3' are dropped, the rest keep their text order. NULL text gives an
    empty array.
    """
    lines = F.split(F.coalesce(_col(line_items), F.lit("")), LINE_BREAK_PATTERN)
    matched = F.filter(lines, lambda line: line.rlike(ITEM_LINE_PATTERN))
    return F.transform(
        matched,
        lambda line: F.struct(
            F.regexp_extract(line, ITEM_LINE_PATTERN, 1).alias("product_name"),
            F.regexp_extract(line, ITEM_LINE_PATTERN, 2).try_cast("bigint").alias("quantity"),
        ),
    )


def has_item_line(line_items: Column | str) -> Column:
    """True when at least one line of the text block is an item line."""
    return F.size(item_lines(line_items)) > 0


def log1p_clipped(c: Column | str) -> Column:
    """ln(1 + max(x, 0))."""
    return F.log1p(F.greatest(_col(c), F.lit(0.0)))
