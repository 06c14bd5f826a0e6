"""Property: cleaning by the codebook in Spark (raw-column filters, one
projection) equals a plain recode-then-filter reading of the same codebook,
for random rows that mix codes, unknown codes, NULL, NaN and fractions."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from surveyspark.codebook import STRICT_CODEBOOK, SURVEY_CODEBOOK, SURVEY_COLUMNS
from surveyspark.operators import cleaning as ops

VALUES = st.one_of(
    st.sampled_from([0.0, 1.0, 2.0, 3.0, 4.0, 5.0, 7.0, 8.0, 9.0, 14.0, 77.0, 88.0, 99.0, 2500.0, 2.5]),
    st.none(),
    st.just(float("nan")),
)
ROWS = st.lists(st.fixed_dictionaries({c: VALUES for c in SURVEY_COLUMNS}), min_size=1, max_size=60)


def missing(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v))


def expected_clean(row: dict, codebook) -> dict | None:
    """Recode each column from the raw row, then drop on recoded drop codes."""
    if any(missing(row[c]) for c in codebook.columns):
        return None
    out = {}
    for rule in codebook.rules:
        raw = row[rule.column]
        new = raw
        for old, to in rule.recode:
            if raw == old:
                new = to
                break
        else:
            if rule.fallback:
                new = row[rule.fallback]
        if rule.allowed is not None and raw not in rule.allowed:
            return None
        if new in rule.drop:
            return None
        out[rule.column] = new
    if codebook.require_whole_numbers and any(row[c] != math.floor(row[c]) for c in codebook.columns):
        return None
    return out


def key(d: dict) -> tuple:
    return tuple(("nan",) if isinstance(v, float) and math.isnan(v) else v for v in (d[c] for c in SURVEY_COLUMNS))


@settings(max_examples=6, deadline=None)
@given(ROWS)
def test_spark_cleaning_equals_recode_then_filter(spark, rows):
    schema = "resp_id BIGINT, " + ", ".join(f"`{c}` DOUBLE" for c in SURVEY_COLUMNS)
    df = spark.createDataFrame([(i, *[r[c] for c in SURVEY_COLUMNS]) for i, r in enumerate(rows)], schema)
    for codebook in (SURVEY_CODEBOOK, STRICT_CODEBOOK):
        got = {r["resp_id"]: {c: (float(r[c]) if r[c] is not None else None) for c in SURVEY_COLUMNS}
               for r in ops.clean(df, codebook, ("resp_id",)).collect()}
        want = {i: e for i, e in ((i, expected_clean(r, codebook)) for i, r in enumerate(rows)) if e is not None}
        assert set(got) == set(want)
        assert all(key(got[i]) == key(want[i]) for i in want)
