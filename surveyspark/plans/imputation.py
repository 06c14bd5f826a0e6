"""Missing answers filled from similar respondents (hot-deck imputation), so that
cleaning need not drop who left a question out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyspark.codebook import STRICT_CODEBOOK, SURVEY_COLUMNS, Codebook
from surveyspark.functions.codes import is_missing, is_whole_number, raw_drop_condition, recode_rule
from surveyspark.operators.sequencing import sequence_within_key
from surveyspark.plans.cleaning import responses
from surveyspark.sources.store import written

ALIKE_IN = ("DIABETE3", "SEX", "_AGEG5YR")


def usable_answers(codebook: Codebook) -> list[Column]:
    """Each answer recoded, or NULL where it alone makes cleaning drop the row."""
    kind = "int" if codebook.integer_output else "double"
    out = []
    for rule in codebook.rules:
        usable = [is_whole_number(F.col(rule.column)) if codebook.require_whole_numbers else ~is_missing(rule.column)]
        if (drop := raw_drop_condition(rule)) is not None:
            usable.append(~drop)
        out.append(F.when(F.forall(F.array(*usable), lambda ok: ok), recode_rule(rule)).cast(kind).alias(rule.column))
    return out


def _cell(columns: Sequence[str]) -> Column:
    return F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("?")) for c in columns])


def fill_from_donors(spark: SparkSession, people: DataFrame, answers: Sequence[str], alike_in: Sequence[str], id_col: str = "resp_id") -> DataFrame:
    """Fill the NULL ``answers`` of each row from one complete row, its donor.

    A donor has the same ``alike_in`` answers as far as the row has them.  Rows that
    are equal in these (NULL being a value) take their suitable donors in turn, so
    any two donors serve a group equally often, give or take one.  Adds ``donor_id``
    (NULL for complete rows and where no donor fits) and ``n_filled``.  ``id_col``
    must be unique and not NULL.

    Donors are numbered within cells of equal ``alike_in`` answers, and rows within
    their groups, both by a range sort that splits large ones.  The tables of cells
    and groups have a row per combination of codes; there a group's suitable cells
    are laid end to end.  A row's number modulo their total length gives its cell
    and the donor's number in it, and one equality join fetches the donor.
    """
    complete = F.forall(F.array(*[F.col(c).isNotNull() for c in answers]), lambda known: known)
    people = people.withColumn("cell", _cell(alike_in))
    donors = sequence_within_key(spark, people.where(complete), "cell", [id_col], number_type="bigint")
    lacking = sequence_within_key(spark, people.where(~complete), "cell", [id_col], number_type="bigint")

    cells = donors.groupBy("cell", *alike_in).agg(F.count("*").alias("n"))
    groups = lacking.select("cell", *alike_in).distinct()
    # one group per set of answers known, matched on just these answers
    fits = None
    for known in range(1 << len(alike_in)):
        given = [c for at, c in enumerate(alike_in) if known >> at & 1]
        same = groups.where(F.forall(F.array(*[F.col(c).isNotNull() == F.lit(c in given) for c in alike_in]), lambda ok: ok))
        pools = cells.groupBy(*given).agg(F.array_sort(F.collect_list(F.struct("cell", "n"))).alias("pool"))
        if given:
            matched = same.join(pools, given).select(same["cell"], "pool")
        else:
            matched = same.select("cell", F.lit(1).alias("all")).join(pools.select(F.lit(1).alias("all"), "pool"), "all").select("cell", "pool")
        fits = matched if fits is None else fits.unionByName(matched)
    laid = (
        fits.select(F.col("cell").alias("group"), F.posexplode("pool").alias("at", "donors"))
        .select("group", "donors.*", F.sum("donors.n").over(Window.partitionBy("group").orderBy("at")).alias("end"))
        .groupBy("group").agg(F.max("end").alias("total"), F.array_sort(F.collect_list(F.struct("end", "n", "cell"))).alias("pool"))
    )
    turn = lacking.join(laid, lacking["cell"] == laid["group"], "left").withColumn("turn", F.pmod(F.col("seq") - 1, F.col("total")))
    chosen = F.get(F.filter("pool", lambda c: c["end"] > F.col("turn")), F.lit(0))
    placed = turn.withColumn("from", chosen).select(
        id_col, *answers, F.col("from.cell").alias("donor_cell"), (F.col("turn") - F.col("from.end") + F.col("from.n") + 1).alias("donor_seq"))

    given = donors.select(F.col("cell").alias("donor_cell"), F.col("seq").alias("donor_seq"), F.col(id_col).alias("donor_id"), F.struct(*answers).alias("donor"))
    taken = sum((F.col(c).isNull().cast("int") for c in answers), F.lit(0))
    filled = placed.join(given, ["donor_cell", "donor_seq"], "left").select(
        id_col, "donor_id", F.when(F.col("donor_id").isNotNull(), taken).otherwise(0).alias("n_filled"),
        *[F.coalesce(F.col(c), F.col(f"donor.{c}")).alias(c) for c in answers])
    none = F.lit(None).cast(people.schema[id_col].dataType)
    return filled.unionByName(donors.select(id_col, none.alias("donor_id"), F.lit(0).alias("n_filled"), *answers))


def impute_missing_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every respondent once with its recoded answers; those missing, refused or
    unknown come from a respondent with the same diabetes answer, sex and age."""
    people = responses(spark, data_dir).where("resp_id is not null").dropDuplicates(["resp_id"])
    people = written(people.select("resp_id", *usable_answers(STRICT_CODEBOOK)), "respondents-to-fill")
    return fill_from_donors(spark, people, SURVEY_COLUMNS, ALIKE_IN)
