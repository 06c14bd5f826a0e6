"""Finding benchmark questions inside documents, also with other numbers or names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.llm.shared import row_key, saved
from surveyspark.sources.tables import read_table

WORDS = 5  # of a template window, and how far a match may grow beyond it
PLAIN_WORDS = 3  # that a window needs beside its slots to match with other values in them

# Marks of slots, from the private use area: a number, a name, a unit; and a point or comma
# inside a number.
NUMBER, NAME, UNIT, POINT = "\ue000", "\ue001", "\ue002", "\ue003"
# "One" is left out, as it mostly stands for a person or thing.
NUMBER_WORDS = "two|three|four|five|six|seven|eight|nine|ten|eleven|twelve|thirteen|fourteen|fifteen|sixteen|seventeen|eighteen|nineteen|twenty|thirty|forty|fifty|sixty|seventy|eighty|ninety|hundred|thousand|million"
UNITS = "mm|cm|m|km|in|ft|mi|miles?|mg|g|kg|lbs?|ml|l|litres?|liters?|s|sec|seconds?|min|minutes?|h|hours?|days?|weeks?|months?|years?|mph|kmh|hz|w|kw|j|kj|percent|cents?|dollars?|euros?|pounds?|degrees?"
# Capitalised, these are never names.
FUNCTION_WORDS = (
    "a|an|the|this|that|these|those|there|here|i|you|he|she|it|we|they|his|her|its|my|your|our|their|who|whom|whose|what|which|when|where|why|how|"
    "is|are|was|were|be|has|have|had|do|does|did|can|could|would|should|must|if|then|else|and|or|but|nor|not|no|yes|so|as|at|by|for|from|in|into|of|off|on|out|over|to|under|up|with|without|"
    "after|before|between|during|until|while|since|because|although|about|all|any|both|each|every|some|many|much|more|most|one|two|only|also|let"
)


def slot_words(text: Column) -> Column:
    """The words of a text in lower case, one space between them.

    Numbers in digits or words, capitalised words, and units after a number carry the
    mark of their kind in front of their value.  Function words are never names, and words all
    in capitals only behind a word that is not."""
    capital = r"(?=\p{Lu})(?:(?<=[\p{Ll}\p{N}],? )|(?<![\p{L}\p{M}\p{N}])(?=\p{Lu}\p{M}*\p{Ll}))"
    named = F.regexp_replace(text, rf"{capital}(?!(?i:{FUNCTION_WORDS}|{NUMBER_WORDS})(?![\p{{L}}\p{{M}}]))", NAME)
    joined = F.regexp_replace(named, r"[.,](?<=\p{N}.)(?=\p{N})", POINT)
    numbered = F.regexp_replace(joined, rf"\p{{N}}[\p{{N}}{POINT}]*", f" {NUMBER}$0 ")
    words = F.lower(F.regexp_replace(F.concat(F.lit(" "), numbered), rf"[^\p{{L}}\p{{M}}\p{{N}}{NUMBER}-{POINT}]+", " "))
    counted = F.regexp_replace(words, rf" (?=[efhmnst])({NUMBER_WORDS})(?= |$)", f" {NUMBER}$1")
    return F.trim(F.regexp_replace(counted, rf"({NUMBER}[^ ]+) ({UNITS})(?= |$)", f"$1 {UNIT}$2"))


def _is_slot(word: Column) -> Column:
    return word.between(NUMBER, UNIT)


def _worded(texts: DataFrame, *kept: str) -> DataFrame:
    """``words`` and, with slots reduced to the mark of their kind, ``template``.

    Both have ``WORDS`` empty words at each end, so that every window has
    neighbours."""
    edge = " " * WORDS
    marked = F.concat(F.lit(edge), F.col("marked"), F.lit(edge))
    return texts.select(
        *kept, F.split(F.translate(marked, NUMBER + NAME + UNIT, ""), " ").alias("words"),
        F.split(F.regexp_replace(marked, f"([{NUMBER}-{UNIT}])[^ ]+", "$1"), " ").alias("template"))


def _windows(worded: DataFrame, sizes: list[int], *kept: str) -> DataFrame:
    """Each run of as many words as ``sizes`` say: its ``place``, ``size`` and, as
    ``window``, the hash of its template; with few plain words, or fewer than
    ``WORDS`` in all, the hash of its words as they are."""
    # outer, or Spark would split every text once more to look for empty arrays
    placed = worded.select("*", F.posexplode_outer("template").alias("place", "word")).where("word != ''")
    template, words = ([F.get(column, F.col("place") + i) for i in range(WORDS)] for column in ("template", "words"))
    plain = sum(((~_is_slot(word)).cast("int") for word in template), F.lit(0))

    def window(size: int) -> Column:
        literal = F.xxhash64(*words[:size])
        return F.when(template[size - 1] != "", literal if size < WORDS else F.when(plain >= PLAIN_WORDS, F.xxhash64(*template)).otherwise(literal))

    if len(sizes) == 1:
        found = placed.select(*kept, "place", F.lit(sizes[0]).alias("size"), window(sizes[0]).alias("window"))
    else:
        found = placed.select(*kept, "place", F.inline(F.array(*[F.struct(F.lit(n).alias("size"), window(n).alias("window")) for n in sizes])))
    return found.where("window is not null")


def _around(words: str, place: str) -> Column:
    """The words of a window with ``WORDS`` neighbours on each side."""
    return F.slice(words, F.col(place) + 1 - WORDS, 3 * WORDS)


def _common_words(at: Column) -> Column:
    """The words that item and document share without a gap around a common
    window: their place in the item, and what fills them on both sides if they are slots."""
    zipped = F.transform(F.arrays_zip("asked_template", "given_template", "asked", "given"), lambda w, i: F.struct(
        (i - WORDS).alias("i"), (((w["asked_template"] == w["given_template"]) | (w["asked"] == w["given"])) & (w["asked"] != "")).alias("same"),
        F.when(_is_slot(w["asked_template"]), F.struct(w["asked"].alias("asked"), w["given"].alias("given"))).alias("slot")))
    gaps = F.transform(F.filter(zipped, lambda w: ~w["same"]), lambda w: w["i"])
    before = F.coalesce(F.array_max(F.filter(gaps, lambda i: i < 0)), F.lit(-WORDS - 1))
    behind = F.coalesce(F.array_min(F.filter(gaps, lambda i: i >= 0)), F.lit(2 * WORDS))
    return F.transform(F.filter(zipped, lambda w: (w["i"] > before) & (w["i"] < behind)), lambda w: F.struct((at + w["i"]).alias("at"), w["slot"].alias("slot")))


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", min_share: float = 0.8, min_words: int = 3,
) -> DataFrame:
    """Documents that hold a benchmark item, word for word or re-parameterised.

    Both sides become templates in which numbers, names and units are slots.
    Windows of five template words are joined by hash, and each match grows over
    the equal words around it.  Every place where the item may stand is judged by
    itself: it counts the matches that are shifted against the item like this
    place, by half the item's length more or less at most, and of several for one
    word the nearest.  A document matches when at one place they cover at least
    ``min_share`` of the item's words, and the slots are filled consistently: one
    value of the item always stands for one value in the document, but for a
    share of 1 - ``min_share``.

    One row for each document and item: the id column, ``item_id``, ``coverage``,
    ``consistency`` (1.0 without slots), both of the best place, and ``row``, a key
    of the document's id and text.  Windows with fewer than three plain words match
    with the same values only, and so does an item of less than five words as a whole.
    Items of less than ``min_words`` words are left out, as one or two words are a
    common phrase; 1 keeps all.  Null and empty texts match nothing; repeated rows of either table match once each id and text.
    An empty table gives no rows.
    """
    questions = benchmark.select(F.col(item_col).alias("item_id"), slot_words(F.col(item_text_col)).alias("marked")).distinct()
    numbered = _worded(questions.select(F.monotonically_increasing_id().alias("item"), "item_id", "marked"), "item", "item_id")
    items = saved(numbered.withColumn("length", F.size("words") - 2 * WORDS).where(F.col("length") >= min_words), "benchmark-items")
    short = [r.length for r in items.where(F.col("length") < WORDS).select("length").distinct().collect()]  # four at most
    whole = F.col("size") == F.least("length", F.lit(WORDS))
    asked = saved(_windows(items, [WORDS, *short], "item", "length").where(whole).select("item", "window", F.col("place").alias("at")), "benchmark-windows")
    items = items.select("item", "item_id", "length", F.col("words").alias("item_words"), F.col("template").alias("item_template"))

    texts = docs.select(F.col(id_col).alias("doc_id"), row_key(id_col, text_col).alias("row"), slot_words(F.col(text_col)).alias("marked"))
    given = _windows(_worded(texts, "row", "doc_id"), [WORDS, *short], "row", "doc_id", "words", "template")
    # a common window brings its neighbours along, so no text is read or moved again
    given = given.select("row", "doc_id", "window", "place", _around("words", "place").alias("given"), _around("template", "place").alias("given_template"))
    matches = given.join(asked, "window").join(items, "item").select(
        "row", "doc_id", "item_id", "item", "length", "at", (F.col("place") - F.col("at")).alias("shift"),
        "given", "given_template", _around("item_words", "at").alias("asked"), _around("item_template", "at").alias("asked_template"),
    ).withColumn("words", _common_words(F.col("at")))

    # Cells of shifts, as wide as the item is long; a match also goes to the cell it is near to.
    def cell(shift: Column) -> Column:
        return F.floor(shift / F.col("length"))

    shift, reach = F.col("shift"), F.floor(F.col("length") / 2)
    place = ["row", "doc_id", "item_id", "item", "length", "cell"]
    cells = (
        matches.select(*place[:-1], F.explode(F.array_distinct(F.array(cell(shift - reach), cell(shift + reach)))).alias("cell"), F.struct("shift", "words").alias("match"))
        .groupBy(*place).agg(F.collect_set("match").alias("matches"))
        .where(F.size(F.array_distinct(F.flatten(F.transform("matches", lambda m: m["words"]["at"])))) >= min_share * F.col("length"))
    )
    judged = (
        cells.select(*place, "matches", F.explode(F.array_distinct("matches.shift")).alias("start")).where(cell(F.col("start")) == F.col("cell"))
        .select(*place, "start", F.inline("matches")).withColumn("off", F.abs(shift - F.col("start"))).where(F.col("off") <= reach)
        .select(*place, "start", "off", "shift", F.inline("words"))
        .groupBy(*place, "start", "at").agg(F.min(F.struct("off", "shift", "slot")).alias("nearest"))
        .groupBy(*place, "start").agg((F.count("*") / F.col("length")).alias("coverage"), F.collect_set("nearest.slot").alias("slots"))
    )
    consistency = F.when(F.size("slots") == 0, 1.0).otherwise(F.size(F.array_distinct("slots.asked")) / F.size("slots"))
    return (
        judged.withColumn("consistency", consistency).where((F.col("coverage") >= min_share) & (F.col("consistency") >= min_share))
        .groupBy("row", "doc_id", "item_id").agg(F.max(F.struct("coverage", "consistency")).alias("best"))
        .select(F.col("doc_id").alias(id_col), "item_id", "best.*", "row")
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")).drop("row")
