"""Column expressions used across the jobs. All are built-in Spark
functions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent. Anything else is not a number.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

POSITIVE_INFINITY = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c) -> Column:
    """Text to double, or NULL when the trimmed text is not a finite decimal.

    ``try_cast`` alone is too lenient (it reads ``NaN``, ``Infinity`` and
    ``1d``), so the text must first match :data:`DECIMAL_PATTERN`.
    """
    text = F.trim(_col(c))
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(POSITIVE_INFINITY), value)


def lenient_number(c, fill: float = 0.0) -> Column:
    """Like :func:`parse_decimal`, with ``fill`` in place of NULL."""
    return F.coalesce(parse_decimal(c), F.lit(float(fill)))


def truncated_count(c) -> Column:
    """An episode count from text: a decimal truncated toward zero, NULL when
    it is too large for a count."""
    return parse_decimal(c).try_cast("bigint")


# Keyed hashing: a row's pseudo-random draw is a function of the seed, the
# purpose of the draw and the row's key only, so it does not change with
# partitioning, row order or retries. The first 13 hex digits (52 bits) of
# an MD5 digest give an integer h; u = (h + 0.5) / 2^52 lies in (0, 1).
HASH_BITS = 52


def keyed_hash(seed: int, purpose: str, *keys) -> Column:
    text = F.concat_ws("|", F.lit(str(seed)), F.lit(purpose), *[_col(k).cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, HASH_BITS // 4), 16, 10).cast("bigint")


def keyed_uniform(seed: int, purpose: str, *keys) -> Column:
    return (keyed_hash(seed, purpose, *keys).cast("double") + F.lit(0.5)) / F.lit(float(2 ** HASH_BITS))


def episode_bucket(c="episode_number") -> Column:
    """Early, middle and late episodes: '1-3', '4-8' and '9+'."""
    e = _col(c)
    return F.when(e <= 3, "1-3").when(e <= 8, "4-8").when(e.isNotNull(), "9+")


# Base chance of continuing after episodes 1 to 8; later episodes use 0.40.
BASE_CONTINUATION = [0.80, 0.72, 0.65, 0.60, 0.55, 0.50, 0.47, 0.44]
BASE_CONTINUATION_LATER = 0.40


def baseline_continuation(episode="episode_number", engagement="engagement_level") -> Column:
    """Expected continuation: base(episode) * (0.6 + 0.8 * engagement),
    clipped to 0.01..0.99; NULL when the engagement is unknown."""
    pairs = []
    for i, b in enumerate(BASE_CONTINUATION, start=1):
        pairs += [F.lit(i), F.lit(b)]
    base = F.coalesce(F.try_element_at(F.create_map(*pairs), _col(episode)),
                      F.lit(BASE_CONTINUATION_LATER))
    e = _col(engagement)
    raw = base * (F.lit(0.6) + F.lit(0.8) * e)
    return F.when(e.isNotNull(), F.least(F.greatest(raw, F.lit(0.01)), F.lit(0.99)))


# Playtime tier labels, lowest first.
TIER_LABELS = ["Very Low", "Low", "Medium", "High", "Very High"]
# Engagement quartile labels, lowest first.
QUARTILE_LABELS = ["Q1 (low)", "Q2", "Q3", "Q4 (high)"]


def label_of(rank_col, labels) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in labels]), _col(rank_col) + 1)
