"""Column expressions used across models, checks and fault transforms.

All helpers return ``Column`` objects built from Spark built-ins, so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.vocab import LOCAL_TZ, MONEY

# A plain decimal literal: optional minus, digits, optional fraction.  ``\z``
# anchors at the true end (Java's ``$`` would accept a trailing newline).
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"

MICROS_PER_SECOND = 1_000_000


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_numeric(c: Column | str, dtype: str = MONEY) -> Column:
    """Text to a number only when it is a plain decimal literal, else null."""
    c = col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast(dtype))


def round_half_up_int(c: Column | str) -> Column:
    """Round a decimal half away from zero and cast it to int."""
    return F.round(col(c), 0).try_cast("int")


def lenient_amount(amount_text: Column | str, total_text: Column | str) -> Column:
    """Lenient reading of an order amount for reconciliation.

    First non-null of: the amount as a plain number; the amount with every
    character but digits, '.' and '-' removed; the order total as a plain number.
    """
    amount_text = col(amount_text)
    stripped = F.regexp_replace(amount_text, r"[^0-9.\-]", "")
    return F.coalesce(
        safe_numeric(amount_text),
        F.when(stripped != "", stripped.try_cast(MONEY)),
        safe_numeric(total_text),
    )


def local_day(ts: Column | str, tz: str = LOCAL_TZ) -> Column:
    """Calendar date of a UTC instant in the business time zone.

    Requires the session time zone to be UTC (see ``tillroll.session``).
    """
    return F.to_date(F.from_utc_timestamp(col(ts), tz))


def week_start(day: Column | str) -> Column:
    """Monday of the week holding ``day``."""
    return F.trunc(col(day), "week")


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Fractional seconds from ``earlier`` to ``later``, microsecond precise."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(float(MICROS_PER_SECOND))


def add_seconds(ts: Column | str, seconds: Column) -> Column:
    """Shift a timestamp by fractional seconds, truncated to the microsecond."""
    return F.timestamp_micros(F.unix_micros(col(ts)) + F.floor(seconds * MICROS_PER_SECOND).cast("long"))


def unit_hash(seed: int, tag: str, key: Column | str) -> Column:
    """Deterministic uniform value in [0, 1) for a key.

    The first 8 hex digits of md5('<seed>:<tag>:<key>') read as an integer,
    modulo 10000, over 10000.  A null key gives null, so it is never selected.
    Independent of partitioning, unlike ``rand()``.
    """
    text = F.concat(F.lit(f"{seed}:{tag}:"), col(key))
    head = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
    return (head % 10000) / F.lit(10000.0)


def batch_id_of(window_end: Column | str) -> Column:
    """Batch id of a load window: its UTC end as YYYYMMDDTHHMMSSZ."""
    return F.date_format(col(window_end), "yyyyMMdd'T'HHmmss'Z'")


def window_end_of(ts: Column | str, minutes: int = 30) -> Column:
    """End of the epoch-aligned window ``(end - minutes, end]`` holding ``ts``."""
    period = minutes * 60 * MICROS_PER_SECOND
    micros = F.unix_micros(col(ts))
    return F.timestamp_micros(
        F.when(micros % period == 0, micros).otherwise((F.floor(micros / period) + 1).cast("long") * period)
    )


def nulls_last_key(*cols: Column | str) -> list[Column]:
    """Sort-key fields ordering nulls after values when compared ascending."""
    out: list[Column] = []
    for c in cols:
        c = col(c)
        out.extend([c.isNull(), c])
    return out


def no_nan(c: Column | str) -> Column:
    """NaN and infinities become null."""
    c = col(c)
    return F.when(~(F.isnan(c) | (F.abs(c) == F.lit(float("inf")))), c)


def json_number_text(c: Column | str) -> Column:
    """Plain decimal spelling of a double, so JSON payloads avoid exponents.

    Uses a 10-digit decimal rendering when it round-trips exactly, else the
    shortest double spelling.
    """
    c = no_nan(c)
    dec = c.try_cast("decimal(38,10)")
    plain = F.regexp_replace(F.regexp_replace(dec.cast("string"), r"0+$", ""), r"\.$", "")
    return F.when(dec.isNotNull() & (dec.cast("double") == c), plain).otherwise(c.cast("string"))
