"""Column expressions over numeric vectors and text lines.

Everything here is a plain Spark Column, so it runs inside whole-stage codegen on
the executors and composes with Catalyst's pushdown and pruning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate tokens on a line: ASCII space, tab, carriage return, line feed.
WHITESPACE_CLASS = "[ \\t\\r\\n]"

# A decimal number token: optional sign, digits with at most one point and digits on
# at least one side, optional exponent with optional sign.
_NUMBER = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"
NUMBER_TOKEN = f"^{_NUMBER}\\z"

# Such tokens with single spaces between them. Possessive, so that long lines need no deep stack.
NUMBERS_ONLY = f"^(?:{_NUMBER}(?: |\\z))++\\z"

# Spellings of non-finite values, any case, optional sign.
NON_FINITE_TOKEN = "(?i)^[+-]?(nan|inf|infinity)\\z"

# Reasons a text line is rejected, in the order they are checked.
NOT_FINITE = "not_finite"
NOT_A_NUMBER = "not_a_number"
WRONG_WIDTH = "wrong_width"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_trim(text) -> Column:
    """Remove leading and trailing ASCII white space (Spark's trim only removes spaces)."""
    return F.btrim(_col(text), F.lit(" \t\r\n"))


def is_blank(text) -> Column:
    """True for an empty or white-space-only line."""
    return ascii_trim(text) == F.lit("")


def line_tokens(text) -> Column:
    """Tokens of a line: the trimmed text split on runs of ASCII white space."""
    return F.split(ascii_trim(text), f"{WHITESPACE_CLASS}+")


def tokens_reason(tokens, width: int | None) -> Column:
    """Reject reason for a token array, or null when every token is a finite number
    and there are exactly ``width`` of them (any count when ``width`` is None)."""
    toks = _col(tokens)
    # Nearly all lines are valid, so that is found out first, with one look at all tokens together.
    values = tokens_to_vector(toks)
    finite = (F.array_join(toks, " ").rlike(NUMBERS_ONLY) & ~F.array_contains(values, float("inf"))
              & ~F.array_contains(values, float("-inf")))
    non_finite = F.exists(
        toks,
        lambda t: t.rlike(NON_FINITE_TOKEN)
        | (t.rlike(NUMBER_TOKEN) & (F.abs(t.try_cast("double")) == F.lit(float("inf")))),
    )
    not_number = F.exists(toks, lambda t: ~t.rlike(NUMBER_TOKEN))
    wrong_width = F.lit(None) if width is None else F.when(F.size(toks) != F.lit(width), F.lit(WRONG_WIDTH))
    return F.when(finite, wrong_width).when(non_finite, F.lit(NOT_FINITE)).when(not_number, F.lit(NOT_A_NUMBER))


def tokens_to_vector(tokens) -> Column:
    """The tokens as array<double>; only meaningful for tokens that passed tokens_reason."""
    return _col(tokens).try_cast("array<double>")


def is_finite_vector(features, width: int | None = None) -> Column:
    """Non-null array, no null, NaN or infinite element, and the given length."""
    f = _col(features)
    ok = f.isNotNull() & F.forall(
        f, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    )
    if width is not None:
        ok = ok & (F.size(f) == F.lit(width))
    return ok


def l2_norm(features) -> Column:
    """Euclidean length of a numeric array."""
    return F.sqrt(F.aggregate(_col(features), F.lit(0.0), lambda acc, x: acc + x * x))


def l2_normalize(features) -> Column:
    """Divide a vector by its Euclidean length; a zero vector is returned unchanged.

    The vector is first divided by its largest magnitude, so squares of very large or
    small values neither overflow nor vanish. Arrays of one element bind a value to a
    name, so that neither divisor is computed again for each element.
    """
    def divided(vector: Column, by: Column) -> Column:
        return F.transform(F.array(by), lambda d: F.transform(
            vector, lambda x: F.when(d == 0, x).otherwise(x / d)))[0]

    f = _col(features).cast("array<double>")
    scaled = divided(f, F.array_max(F.transform(f, F.abs)))
    return F.transform(F.array(scaled), lambda v: divided(v, l2_norm(v)))[0]


def normalized_role(role) -> Column:
    """Role label trimmed of ASCII white space and lower-cased ('train' / 'monitor')."""
    return F.lower(ascii_trim(role))


def hour_bucket(ts, start_micros: int, width_seconds: int) -> Column:
    """Zero-based index of the fixed-width interval holding ``ts``, counted from
    ``start_micros`` (a UTC instant), independent of the session time zone."""
    return F.floor(
        (F.unix_micros(_col(ts)) - F.lit(start_micros)) / F.lit(width_seconds * 1_000_000)
    ).cast("bigint")


def hour_of(ts) -> Column:
    """Start of the UTC hour that a timestamp lies in, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_micros(_col(ts)) / 3_600_000_000) * 3600)


def capture_hour(file_path) -> Column:
    """UTC hour of the stamp ``YYYYMMDD-HHMMSS`` that begins a file's name; null without a valid one."""
    stamp = F.regexp_extract(_col(file_path), r"(?:^|/)(\d{8}-\d{6})[^/]*$", 1)
    return hour_of(F.try_to_timestamp(F.concat(stamp, F.lit("+0000")), F.lit("yyyyMMdd-HHmmssZ")))
