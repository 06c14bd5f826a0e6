"""The survey codebook, held as data.

Each answer column has one rule: ordered ``(old, new)`` recode pairs, the codes
that make a row unusable ("drop codes", judged on the recoded value), and an
optional fallback column whose raw value replaces any value the pairs do not
list.  Cleaning operators turn these rules into Spark ``Column`` expressions,
so a different survey wave only needs a different table of rules.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# The 25 answer columns of the survey extract, in survey order.
SURVEY_COLUMNS: tuple[str, ...] = (
    "DIABETE3", "_BMI5", "_RFBMI5", "_RFHYPE5", "TOLDHI2", "_CHOLCHK", "CHCKIDNY",
    "SMOKE100", "_RFDRHV5", "CVDSTRK3", "_MICHD", "_TOTINDA", "_FRTLT1", "_VEGLT1",
    "GENHLTH", "PHYSHLTH", "MENTHLTH", "DIFFWALK", "HLTHPLN1", "MEDCOST", "CHECKUP1",
    "SEX", "_AGEG5YR", "EDUCA", "INCOME2",
)

LABEL_COLUMN = "DIABETE3"

# The 24 learning features: every answer except the label, in survey order.
FEATURE_COLUMNS: tuple[str, ...] = tuple(c for c in SURVEY_COLUMNS if c != LABEL_COLUMN)

# Yes/no risk factors that the cleaning turns into 0/1 flags.
RISK_FACTOR_COLUMNS: tuple[str, ...] = (
    "_RFBMI5", "_RFHYPE5", "TOLDHI2", "CHCKIDNY", "SMOKE100", "_RFDRHV5", "CVDSTRK3",
    "_TOTINDA", "_FRTLT1", "_VEGLT1", "DIFFWALK", "HLTHPLN1", "MEDCOST",
)


@dataclass(frozen=True)
class ColumnRule:
    """How one answer column is cleaned.

    ``recode``: ordered pairs; the first pair whose old value equals the raw
    value applies, and a result never feeds a second pair.
    ``drop``: codes that remove the row when the recoded value equals one.
    ``fallback``: column whose raw value replaces a non-NULL value that no pair
    lists (NULL stays NULL).
    ``allowed``: when set, raw values outside it remove the row.
    """

    column: str
    recode: tuple[tuple[float, float], ...] = ()
    drop: tuple[float, ...] = ()
    fallback: str | None = None
    allowed: tuple[float, ...] | None = None


@dataclass(frozen=True)
class Codebook:
    """An ordered set of column rules plus whole-row requirements."""

    rules: tuple[ColumnRule, ...]
    require_whole_numbers: bool = False
    integer_output: bool = False
    name: str = field(default="compatible")

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(r.column for r in self.rules)

    def rule(self, column: str) -> ColumnRule:
        for r in self.rules:
            if r.column == column:
                return r
        raise KeyError(column)


YES_NO = ((2.0, 0.0),)
ONE_TWO_FLAG = ((1.0, 0.0), (2.0, 1.0))
DONT_KNOW_REFUSED = (7.0, 9.0)
REFUSED = (9.0,)
TWO_DIGIT_UNKNOWN = (77.0, 99.0)

# The analysis codebook: recodes and drop codes per answer column, in survey
# order.  1/2 answers become 1/0 flags (or 0/1 for the risk-factor flags),
# 88 ("none") becomes 0, and 7/9/77/99/14 mark unknown or refused answers.
# The overweight flag falls back to the raw blood-pressure answer for values
# it does not list, which keeps the historical behaviour of the intake job.
SURVEY_CODEBOOK = Codebook(
    rules=(
        ColumnRule("DIABETE3", ((2.0, 0.0), (3.0, 0.0), (1.0, 1.0), (4.0, 1.0)), DONT_KNOW_REFUSED),
        ColumnRule("_BMI5"),
        ColumnRule("_RFBMI5", ONE_TWO_FLAG, REFUSED, fallback="_RFHYPE5"),
        ColumnRule("_RFHYPE5", ONE_TWO_FLAG, REFUSED),
        ColumnRule("TOLDHI2", YES_NO, DONT_KNOW_REFUSED),
        ColumnRule("_CHOLCHK", ((2.0, 0.0), (3.0, 0.0)), REFUSED),
        ColumnRule("CHCKIDNY", YES_NO, DONT_KNOW_REFUSED),
        ColumnRule("SMOKE100", YES_NO, DONT_KNOW_REFUSED),
        ColumnRule("_RFDRHV5", ONE_TWO_FLAG, REFUSED),
        ColumnRule("CVDSTRK3", YES_NO, DONT_KNOW_REFUSED),
        ColumnRule("_MICHD"),
        ColumnRule("_TOTINDA", YES_NO, REFUSED),
        ColumnRule("_FRTLT1", YES_NO, REFUSED),
        ColumnRule("_VEGLT1", YES_NO, REFUSED),
        ColumnRule("GENHLTH", (), DONT_KNOW_REFUSED),
        ColumnRule("PHYSHLTH", ((88.0, 0.0),), TWO_DIGIT_UNKNOWN),
        ColumnRule("MENTHLTH", ((88.0, 0.0),), TWO_DIGIT_UNKNOWN),
        ColumnRule("DIFFWALK", YES_NO, DONT_KNOW_REFUSED),
        ColumnRule("HLTHPLN1", YES_NO, DONT_KNOW_REFUSED),
        ColumnRule("MEDCOST", YES_NO, DONT_KNOW_REFUSED),
        ColumnRule("CHECKUP1", ((8.0, 0.0),), REFUSED),
        ColumnRule("SEX", YES_NO, REFUSED),
        ColumnRule("_AGEG5YR", (), (14.0,)),
        ColumnRule("EDUCA", (), REFUSED),
        ColumnRule("INCOME2", (), TWO_DIGIT_UNKNOWN),
    ),
)


def strict_codebook(base: Codebook = SURVEY_CODEBOOK) -> Codebook:
    """The corrected codebook: an overweight code outside 1/2 removes the row
    instead of borrowing the blood-pressure answer, every answer must be a
    whole number, and answers come out as integers."""
    rules = tuple(
        replace(r, fallback=None, allowed=tuple(old for old, _ in r.recode)) if r.fallback else r
        for r in base.rules
    )
    return Codebook(rules=rules, require_whole_numbers=True, integer_output=True, name="strict")


STRICT_CODEBOOK = strict_codebook()
