"""Column expressions for tab-separated request lines.

The line format is ``person<TAB>item``. Tokens are the non-empty pieces
between tabs, so doubled, leading and trailing tabs are harmless; a token
made of spaces still counts. Each kept token is trimmed of every character
from U+0000 to U+0020 at both ends; other characters such as the no-break
space U+00A0 stay. There is no quoting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Control characters and the space, U+0000 to U+0020, trimmed from both ends
# of a token. \z anchors at the very end, unlike $ which may stop before a
# final line terminator.
EDGE_CONTROL_PATTERN = r"^[\x00-\x20]+|[\x00-\x20]+\z"

BYTE_ORDER_MARK = "﻿"


def strip_edge_controls(col: Column) -> Column:
    """Remove U+0000..U+0020 from both ends of a string."""
    return F.regexp_replace(col, EDGE_CONTROL_PATTERN, "")


def drop_trailing_cr(col: Column) -> Column:
    """Remove one trailing carriage return, if present."""
    return F.regexp_replace(col, r"\r\z", "")


def line_body(line: Column, line_no: Column | None = None) -> Column:
    """The line ready for splitting: one trailing CR removed and, when
    ``line_no`` is given, a byte-order mark removed from line 1."""
    body = drop_trailing_cr(line)
    if line_no is not None:
        body = F.when(line_no == 1, F.regexp_replace(body, "^" + BYTE_ORDER_MARK, "")).otherwise(body)
    return body


def line_tokens(line: Column, line_no: Column | None = None) -> Column:
    """Array of the non-empty tab-separated tokens of a line."""
    return F.filter(F.split(line_body(line, line_no), "\t", -1), lambda t: t != F.lit(""))


def token_reason(n_tokens: Column) -> Column:
    """Why a line with ``n_tokens`` tokens is dropped; null when it parses."""
    return (F.when(n_tokens == 0, F.lit("blank"))
            .when(n_tokens == 1, F.lit("too_few"))
            .when(n_tokens >= 3, F.lit("too_many")))


def is_ascii_digits(col: Column) -> Column:
    """True when the string is one or more ASCII digits and nothing else."""
    return col.rlike(r"^[0-9]+\z")
