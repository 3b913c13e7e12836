"""Parsing of manually entered text: tag lists, quantities and flags."""

from functools import reduce
from operator import and_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace. ``trim`` and ``\s`` both miss the ideographic space produced by Japanese keyboards.
WHITE_SPACE = "".join(
    filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)))
)

PLAIN_INTEGER_PATTERN = r"\A(0|-?[1-9][0-9]{0,17})\z"
_LENIENT_INTEGER_PATTERN = r"\A[+-]?[0-9０-９]++(?:_[0-9０-９]++)*+\z"


def quoted_col(header: str) -> Column:
    """Return the column named ``header``, quoted because manually entered headers may contain dots or backticks."""
    return F.col("`" + header.replace("`", "``") + "`")


def all_non_empty(*columns: Column | str) -> Column:
    """Return whether all ``columns`` are neither null nor ``''``. Whitespace counts as non-empty. Never null."""
    exprs = [F.col(column) if isinstance(column, str) else column for column in columns]
    return reduce(and_, [expr.isNotNull() & (expr != "") for expr in exprs])


def empty_to_null(column: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(column, F.lit(""))


def fill_default(column: Column | str, default: str) -> Column:
    """Replace nulls and empty strings with ``default``."""
    return F.coalesce(empty_to_null(column), F.lit(default))


def strip(column: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(column, F.lit(WHITE_SPACE))


def ascii_upper(column: Column | str) -> Column:
    """Convert ASCII letters to uppercase, leaving all other characters unchanged."""
    return F.translate(column, ascii_lowercase, ascii_uppercase)


def split_tag_list(column: Column | str) -> Column:
    """Split a comma-separated list into trimmed, non-empty tags. Null input gives an empty array.

    Order, case and duplicates are preserved, and only the ASCII comma is a delimiter.
    """
    return F.array_remove(
        F.transform(F.split(F.coalesce(column, F.lit("")), ","), strip), ""
    )


def has_tags(column: Column | str) -> Column:
    """Return whether ``split_tag_list`` would find a tag, without splitting the list."""
    return F.coalesce(column, F.lit("")).rlike(f"[^,{WHITE_SPACE}]")


def parse_integer(cell: Column) -> Column:
    """Parse a manually entered quantity as ``bigint``, returning null if it is not a 64-bit integer.

    Surrounding whitespace, a sign, full-width digits and single underscores between digits are accepted;
    ``3.0``, ``1,000`` and ``1e2`` are not. Plain integers, by far the most common case, take a fast path.
    """
    normalized = F.translate(strip(cell), "０１２３４５６７８９_", "0123456789")
    return F.when(cell.rlike(PLAIN_INTEGER_PATTERN), cell.cast("bigint")).when(
        strip(cell).rlike(_LENIENT_INTEGER_PATTERN), normalized.try_cast("bigint")
    )


def flag_equals(column: Column | str, value: bool) -> Column:
    """Return whether a worksheet flag equals ``value``, ignoring case and surrounding whitespace. Never null."""
    return F.coalesce(column, F.lit("")).rlike(
        rf"\A[{WHITE_SPACE}]*+(?i:{value})[{WHITE_SPACE}]*+\z"
    )


def parse_text_flag(column: Column | str) -> Column:
    """Parse a worksheet flag as a boolean, returning null for blank or unrecognized text."""
    return F.when(flag_equals(column, True), True).when(
        flag_equals(column, False), False
    )
