"""Column-level cleaning: names, formatted numbers, clock texts, casts, gaps.

All of these are single ``select`` projections of built-in expressions, so
they stay inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

# Characters deleted from column names: \ * @ . # $ % ^ & ( ) !
NAME_DELETED_CHARS = "\\*@.#$%^&()!"
# Characters replaced by an underscore in column names: space and slash.
NAME_UNDERSCORE_CHARS = " /"

# Value written into text gaps.
UNKNOWN = "UNKNOWN"


def normalize_name(name: str) -> str:
    """Lower-case, delete ``\\*@.#$%^&()!`` and turn space and ``/`` into ``_``."""
    out = name.lower()
    for ch in NAME_DELETED_CHARS:
        out = out.replace(ch, "")
    for ch in NAME_UNDERSCORE_CHARS:
        out = out.replace(ch, "_")
    return out


def column_name_mapping(columns: Iterable[str], overrides: Mapping[str, str] | None = None) -> dict[str, str]:
    """Map each original name to its normalised name; an override keyed on the
    original name wins.  Raises when two names would collide."""
    overrides = dict(overrides or {})
    mapping = {c: overrides.get(c, normalize_name(c)) for c in columns}
    seen: dict[str, str] = {}
    for original, new in mapping.items():
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {original!r} both normalise to {new!r}")
        seen[new] = original
    return mapping


def normalize_columns(df: DataFrame, overrides: Mapping[str, str] | None = None) -> DataFrame:
    """Rename every column to its normalised name (see :func:`normalize_name`)."""
    mapping = column_name_mapping(df.columns, overrides)
    return df.toDF(*[mapping[c] for c in df.columns])


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the listed columns strictly and keep the rest in place.

    Text that is not a valid value of the target type fails the job, whatever
    the session's ANSI setting, instead of silently becoming NULL.  Entries
    for columns the table lacks are ignored.
    """
    present = {c: t for c, t in types.items() if c in df.columns}
    if not present:
        return df

    def strict(c: str) -> Column:
        cast = F.col(c).try_cast(present[c])
        refused = F.raise_error(F.concat(F.lit(f"{c} is no {present[c]}: "), F.col(c).cast("string")))
        return F.when(F.col(c).isNotNull() & cast.isNull(), refused).otherwise(cast).alias(c)

    return df.select(*[strict(c) if c in present else F.col(c) for c in df.columns])


def clean_numeric_text(c: Column | str) -> Column:
    """Formatted number text to a double.

    In order: a value containing both ``-`` and ``%`` becomes 0; every ``-``
    and ``,`` is deleted; an empty result is NULL; a trailing ``%`` divides by
    100.  So ``1,234`` is 1234, ``-`` NULL, ``-5`` 5, ``45%`` 0.45, ``-3%`` 0.
    """
    c = F.col(c) if isinstance(c, str) else c
    stripped = F.translate(c, "-,", "")
    # The text is valid number syntax once cleaned; ANSI casts raise otherwise.
    number = F.when(stripped.endswith("%"),
                    F.rtrim(F.translate(stripped, "%", "")).cast("double") / 100
                    ).otherwise(stripped.cast("double"))
    return (
        F.when(c.isNull(), F.lit(None).cast("double"))
        .when(c.contains("-") & c.contains("%"), F.lit(0.0))
        .when(stripped == "", F.lit(None).cast("double"))
        .otherwise(number)
    )


def clean_numeric_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    cols = [c for c in columns if c in df.columns]
    return df.withColumns({c: clean_numeric_text(c) for c in cols})


def clock_from_12h(c: Column | str) -> Column:
    """``h:mm[ ]AM/PM`` (any case, padded) to ``HH:mm:ss``; NULL stays NULL,
    anything else fails the job."""
    c = F.col(c) if isinstance(c, str) else c
    parsed = F.try_to_timestamp(F.upper(F.trim(c)), F.lit("h:mm[ ]a"))
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(F.date_format(parsed, "HH:mm:ss"),
                   F.raise_error(F.concat(F.lit("not a 12-hour clock time: "), c)))
    )


def clock_from_fraction(c: Column | str) -> Column:
    """``H:m:s[.fff]`` without zero padding to ``HH:mm:ss``; the fraction is
    dropped.  NULL stays NULL; anything else fails the job."""
    c = F.col(c) if isinstance(c, str) else c
    text = F.trim(c)
    ok = text.rlike(r"^\d{1,2}:\d{1,2}:\d{1,2}(\.\d*)?$")
    whole = F.substring_index(text, ".", 1)
    parts = F.split(whole, ":")
    h, m, s = (F.element_at(parts, i).cast("int") for i in (1, 2, 3))
    valid = ok & (h < 24) & (m < 60) & (s < 60)
    formatted = F.format_string("%02d:%02d:%02d", h, m, s)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(valid, formatted).otherwise(
        F.raise_error(F.concat(F.lit("not an H:m:s clock time: "), c))
    )


def clock_from_hhmm(c: Column | str) -> Column:
    """``HH:mm`` to ``HH:mm:ss`` by appending ``:00``; NULL stays NULL, anything
    else fails the job."""
    c = F.col(c) if isinstance(c, str) else c
    text = F.trim(c)
    ok = text.rlike(r"^\d{1,2}:\d{2}$")
    parts = F.split(text, ":")
    h, m = (F.element_at(parts, i).cast("int") for i in (1, 2))
    valid = ok & (h < 24) & (m < 60)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        valid, F.format_string("%02d:%02d:00", h, m)
    ).otherwise(F.raise_error(F.concat(F.lit("not an HH:mm clock time: "), c)))


CLOCK_STYLES = {"12h": clock_from_12h, "fraction": clock_from_fraction, "hhmm": clock_from_hhmm}


def normalize_clock_columns(df: DataFrame, styles: Mapping[str, str]) -> DataFrame:
    """Rewrite clock texts as ``HH:mm:ss``; ``styles`` maps a column to one of
    ``12h`` (``9:15AM``), ``fraction`` (``9:5:7.250``) or ``hhmm`` (``13:25``)."""
    present = {c: s for c, s in styles.items() if c in df.columns}
    return df.withColumns({c: CLOCK_STYLES[s](c) for c, s in present.items()})


def fill_categorical(df: DataFrame, value: str = UNKNOWN) -> DataFrame:
    """Replace NULL with ``value`` in every string column; nothing else changes."""
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if not text_cols:
        return df
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in text_cols})


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in skip]


def text_of_number(c: Column | str) -> Column:
    """Render a numeric code as text, whole numbers without a fraction."""
    c = F.col(c) if isinstance(c, str) else c
    as_double = c.cast("double")
    return F.when(as_double == F.floor(as_double), F.floor(as_double).cast("bigint").cast("string")).otherwise(
        as_double.cast("string")
    )
