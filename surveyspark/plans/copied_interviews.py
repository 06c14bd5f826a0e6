"""Interviews that may have been copied: respondents of one survey year whose
answers are all equal, or all but one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyspark.codebook import SURVEY_COLUMNS
from surveyspark.plans.cleaning import responses
from surveyspark.sources.store import written


# Patterns are brought together once per group of answers, not once per answer.
ANSWER_GROUPS = 4
# A task makes up to seven keys per pattern and sorts them; so many patterns fit in memory.
TASK_PATTERNS = 100_000


def _prints(seed: int, columns: list[str]) -> list[Column]:
    """A 64-bit hash for each column's value; the position takes part, and a NULL
    has a hash of its own."""
    return [F.xxhash64(F.lit(seed), F.lit(at), F.col(f"`{c}`").isNull(), F.col(f"`{c}`")) for at, c in enumerate(columns)]


def _combined(prints: list[Column]) -> Column:
    return reduce(lambda a, b: a.bitwiseXOR(b), prints)


def _near_patterns(patterns: DataFrame, columns: list[str], prints: list[tuple[Column, Column]], group: range, tasks: int) -> DataFrame:
    """Patterns that another one equals in all but one answer of the ``group``, once for
    each such answer: how many rows the others have, and their lowest id."""
    outside = _combined([F.col("a"), *[prints[at][0] for at in group]])
    without = F.array(*[
        F.struct(F.lit(at).alias("left_out"), F.col("a").bitwiseXOR(prints[at][0]).alias("ka"), F.col("b").bitwiseXOR(prints[at][1]).alias("kb")) for at in group])
    alike = Window.partitionBy("outside", "left_out", "ka", "kb")
    in_turn = alike.orderBy("first")
    return (
        patterns.select("a", "b", "n", "first", outside.alias("outside"), *[F.col(f"`{columns[at]}`") for at in group]).repartition(tasks, "outside")
        .select("outside", "a", "b", "n", "first", F.inline(without))
        .select("a", "b", (F.sum("n").over(alike) - F.col("n")).alias("n_near"),
                F.when(F.row_number().over(in_turn) == 1, F.lead("first").over(in_turn)).otherwise(F.min("first").over(alike)).alias("near_first"))
        .where("n_near > 0")
    )


def similar_interviews(people: DataFrame, answers: list[str], within: str, id_col: str = "resp_id") -> DataFrame:
    """For each row of ``people`` with a twin: ``n_equal`` others with the same
    ``answers``, ``n_near`` others that differ in exactly one, and ``first_match``,
    the lowest id among them.  Only rows with the same ``within`` are compared; NULL
    equals NULL and NaN equals NaN.  ``id_col`` must be unique and not NULL.

    No pairs are formed.  Equal rows are first reduced to one pattern with its count
    and two lowest ids.  Each pattern then has one key per answer, which leaves that
    answer out: two different patterns share such a key exactly if they differ in
    that answer alone, and share no second one.  A key's group has at most as many
    patterns as the left-out answer has values.  Keys are XORs of 128 bits in all, so
    leaving an answer out costs one more XOR.

    Patterns that differ in one answer agree in all answers outside that answer's
    group.  So patterns are shuffled by those, once per group, and the keys that leave
    out an answer of the group are formed and compared where the patterns then are.
    """
    columns = [within, *answers]
    keyed = people.select("*", _combined(_prints(1, columns)).alias("a"), _combined(_prints(2, columns)).alias("b"))
    counts = keyed.groupBy("a", "b").agg(F.count("*").alias("n"))
    # rows beyond the first two of a pattern are dropped before the shuffle
    place = F.row_number().over(Window.partitionBy("a", "b").orderBy(id_col))
    lowest = keyed.withColumn("place", place).where("place <= 2").groupBy("a", "b").agg(
        F.min(id_col).alias("first"), F.max(id_col).alias("second"), F.first(F.struct(*[F.col(f"`{c}`") for c in columns])).alias("values"))
    patterns = written(lowest.join(counts, ["a", "b"]).select("a", "b", "n", "first", "second", "values.*"), "answer-patterns")

    prints = list(zip(_prints(1, columns), _prints(2, columns), strict=True))
    tasks = patterns.count() // TASK_PATTERNS + 1
    groups = [range(at, len(columns), ANSWER_GROUPS) for at in range(1, min(ANSWER_GROUPS, len(answers)) + 1)]
    matched = [_near_patterns(patterns, columns, prints, group, tasks) for group in groups]
    near = reduce(DataFrame.unionByName, matched).groupBy("a", "b").agg(F.sum("n_near").alias("n_near"), F.min("near_first").alias("near_first"))
    found = patterns.select("a", "b", "n", "first", "second").join(near, ["a", "b"], "left").where("n > 1 or n_near is not null")
    equal_first = F.when(F.col("n") > 1, F.when(F.col(id_col) == F.col("first"), F.col("second")).otherwise(F.col("first")))
    return keyed.join(found, ["a", "b"]).select(
        *people.columns, (F.col("n") - 1).alias("n_equal"), F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.least(equal_first, "near_first").alias("first_match"))


def suspected_interview_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respondents whose raw answers another respondent of the same survey year
    repeats, all 25 or all but one.  Rows without a respondent id are left out."""
    carried = ["resp_id", "survey_year", "state_code", "source_file"]
    people = responses(spark, data_dir).where("resp_id is not null").select(*carried, *SURVEY_COLUMNS).dropDuplicates(["resp_id"])
    return similar_interviews(written(people, "interviews"), list(SURVEY_COLUMNS), "survey_year").select(*carried, "n_equal", "n_near", "first_match")


# SQL of the same report, comparing all pairs of a survey year.
SUSPECTED_INTERVIEW_COPIES_SQL = """
WITH people AS (SELECT DISTINCT * FROM responses WHERE resp_id IS NOT NULL),
pairs AS (
  SELECT p.resp_id, q.resp_id AS other, """ + " + ".join(f"(p.{c} IS NOT DISTINCT FROM q.{c})::INT" for c in SURVEY_COLUMNS) + """ AS agreed
  FROM people p JOIN people q ON coalesce(p.survey_year, -1) = coalesce(q.survey_year, -1) AND p.resp_id <> q.resp_id
),
found AS (
  SELECT resp_id, count(*) FILTER (WHERE agreed = 25) AS n_equal, count(*) FILTER (WHERE agreed = 24) AS n_near, min(other) AS first_match
  FROM pairs WHERE agreed >= 24 GROUP BY resp_id
)
SELECT resp_id, survey_year, state_code, source_file, n_equal, n_near, first_match FROM found JOIN people USING (resp_id)
"""
