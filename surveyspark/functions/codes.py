"""Column expressions built from codebook rules.

Everything here returns a ``pyspark.sql.Column`` made of built-in functions,
so the expressions stay inside whole-stage code generation and filters on raw
columns reach the Parquet scan.  Each test is written once and short, and
tests of all answers run over an array: written out for a whole codebook they
make a generated method of more than 8000 bytes, which the JVM only interprets.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from surveyspark.codebook import Codebook, ColumnRule


def recode_values(column: str, pairs: Sequence[tuple[float, float]], fallback: str | None = None) -> Column:
    """Map old codes to new ones; the first matching pair wins.

    NULL stays NULL.  An unlisted value is kept, or replaced by the raw value
    of ``fallback`` when one is given.
    """
    src = F.col(column)
    otherwise = F.col(fallback) if fallback else src
    if not pairs:
        return otherwise if fallback else src
    expr = F.when(src.isNull(), src) if fallback else F
    for new, same in groupby(pairs, lambda pair: pair[1]):
        expr = expr.when(src.isin([old for old, _ in same]), F.lit(new))
    return expr.otherwise(otherwise)


def recode_rule(rule: ColumnRule) -> Column:
    return recode_values(rule.column, rule.recode, rule.fallback)


def any_of(conds: Iterable[Column]) -> Column:
    conds = list(conds)
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def all_of(conds: Iterable[Column]) -> Column:
    conds = list(conds)
    return reduce(lambda a, b: a & b, conds) if conds else F.lit(True)


def raw_drop_condition(rule: ColumnRule) -> Column | None:
    """True when the rule's *recoded* value is a drop code, written on raw
    columns so that Spark can push it into the scan.

    A drop code can arise in three ways: a pair maps a raw code onto it, an
    unlisted raw value already is one, or (with a fallback) an unlisted value
    borrows a fallback value that is one.  For complete rows this equals
    testing the recoded value.
    """
    if not rule.drop and rule.allowed is None:
        return None
    src = F.col(rule.column)
    listed = [old for old, _ in rule.recode]
    conds = []
    dropped = [old for old, new in rule.recode if new in rule.drop]
    if not rule.fallback:
        dropped += [code for code in rule.drop if code not in listed]
    if dropped:
        conds.append(src.isin(dropped))
    if rule.drop and rule.fallback:
        unlisted = ~src.isin(listed) if listed else F.lit(True)
        conds.append(unlisted & F.col(rule.fallback).isin(list(rule.drop)))
    if rule.allowed is not None:
        conds.append(~src.isin(list(rule.allowed)))
    return any_of(conds)


def recoded_drop_condition(rule: ColumnRule, recoded: Column) -> Column | None:
    """True when an already recoded value is a drop code (or, for rules with
    an allowed domain, when the raw value lies outside it)."""
    conds = []
    if rule.drop:
        conds.append(recoded.isin(list(rule.drop)))
    if rule.allowed is not None:
        conds.append(~F.col(rule.column).isin(list(rule.allowed)))
    return any_of(conds) if conds else None


def is_missing(column: str) -> Column:
    """NULL or NaN."""
    c = F.col(column)
    return c.isNull() | F.isnan(c)


def complete_condition(columns: Sequence[str]) -> Column:
    """True when every listed column is neither NULL nor NaN."""
    known = all_of(F.col(c).isNotNull() for c in columns)  # reaches the scan
    return known & F.forall(F.array(*[F.col(c) for c in columns]), lambda value: ~F.isnan(value)) if columns else known


def is_whole_number(c: Column) -> Column:
    """True for finite values without a fractional part (NULL for NULL)."""
    return c == F.floor(c)  # the floor of NaN is 0


def is_invalid_code(c: Column) -> Column:
    """A non-NULL value that cannot be a survey code: NaN, negative or not whole."""
    return F.isnan(c) | (c < 0) | (c != F.floor(c))


def keep_condition(codebook: Codebook) -> Column:
    """True for rows that cleaning keeps: complete, whole numbers where
    required, and no drop code in any recoded answer."""
    conds = [complete_condition(codebook.columns)]
    if codebook.require_whole_numbers:
        conds.extend(is_whole_number(F.col(c)) for c in codebook.columns)
    for rule in codebook.rules:
        drop = raw_drop_condition(rule)
        if drop is not None:
            conds.append(~drop)
    return all_of(conds)


def first_failure(codebook: Codebook) -> tuple[Column, Column]:
    """(reason, bad value) for a row that cleaning rejects: ``'incomplete'``
    when an answer is missing, else the first column in codebook order whose
    recoded value is a drop code, with that column's raw value."""
    incomplete = ~complete_condition(codebook.columns)
    reason = F.when(incomplete, F.lit("incomplete"))
    value = F.when(incomplete, F.lit(None).cast("double"))
    for rule in codebook.rules:
        conds = []
        if codebook.require_whole_numbers:
            conds.append(~is_whole_number(F.col(rule.column)))
        drop = raw_drop_condition(rule)
        if drop is not None:
            conds.append(drop)
        if conds:
            hit = any_of(conds)
            reason = reason.when(hit, F.lit(rule.column))
            value = value.when(hit, F.col(rule.column).cast("double"))
    return reason, value
