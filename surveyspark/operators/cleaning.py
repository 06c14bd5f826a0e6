"""Generic cleaning operators over any DataFrame of coded answers.

All of them are narrow transformations (no shuffle): one ``where`` and one
``select`` per call, so Catalyst merges them with the scan and pushes the raw
drop-code filters into Parquet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyspark.codebook import SURVEY_CODEBOOK, Codebook
from surveyspark.functions.codes import (
    all_of,
    complete_condition,
    first_failure,
    keep_condition,
    recode_rule,
)


class MissingColumnError(ValueError):
    """A required column is absent from the input."""


def require_columns(df: DataFrame, names: Sequence[str], where: str = "input") -> None:
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise MissingColumnError(f"{where} lacks required column(s): {', '.join(missing)}")


def project_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep exactly ``names``, in that order; a missing name is an error."""
    require_columns(df, names)
    return df.select(*[F.col(f"`{n}`") for n in names])


def drop_incomplete(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop rows with NULL or NaN in any of ``names``; other columns may be NULL."""
    require_columns(df, names)
    return df.where(complete_condition(names))


def recode_columns(df: DataFrame, codebook: Codebook = SURVEY_CODEBOOK, carry: Sequence[str] = ()) -> DataFrame:
    """Recode every codebook column from its raw value, without dropping rows.

    Fallbacks read the raw value of the other column, because all recodes are
    evaluated against the input row in a single ``select``.
    """
    require_columns(df, list(codebook.columns) + list(carry))
    out_type = "int" if codebook.integer_output else None
    exprs = []
    for rule in codebook.rules:
        e = recode_rule(rule)
        if out_type:
            e = e.cast(out_type)
        exprs.append(e.alias(rule.column))
    return df.select(*[F.col(c) for c in carry], *exprs)


def drop_sentinels(df: DataFrame, codes: dict[str, Sequence[float]]) -> DataFrame:
    """Keep rows whose listed columns are non-NULL and hold none of their codes.

    NaN equals no code and passes; NULL fails.
    """
    require_columns(df, list(codes))
    return df.where(all_of(F.col(c).isNotNull() & ~F.col(c).isin(list(v)) for c, v in codes.items()))


def clean(df: DataFrame, codebook: Codebook = SURVEY_CODEBOOK, carry: Sequence[str] = ()) -> DataFrame:
    """Apply the whole codebook: drop incomplete rows and rows whose recoded
    value is a drop code, then recode.

    The filter is written on raw columns (drop codes commute with the
    recodes), so it is pushed to the scan; the recode is one projection.
    """
    require_columns(df, list(codebook.columns) + list(carry))
    return recode_columns(df.where(keep_condition(codebook)), codebook, carry)


def rejected(df: DataFrame, codebook: Codebook = SURVEY_CODEBOOK, carry: Sequence[str] = ()) -> DataFrame:
    """Rows that ``clean`` removes, with the reason and the offending raw value."""
    reason, value = first_failure(codebook)
    return (
        df.where(~keep_condition(codebook))
        .select(*[F.col(c) for c in carry], reason.alias("reason"), value.alias("bad_value"))
    )
