"""Quality rules for documents: a threshold table compiled into one Spark projection."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SPACE = r"\x20\x09-\x0D"
_WINDOW = 5

#: Frequent function words of the languages that web corpora hold most of.
STOP_WORDS = (
    "the of and to in is that it for was on are as with "
    "le la les de des et un une que est en du dans pour "
    "der die das und den von zu mit ist ein eine nicht "
    "el los las y por con para no se del al una "
    "il di che e non per sono o os da do em um uma "
    "het een van niet op och att det som yang dan di ini itu i w na z nie"
).split()


class Rule(NamedTuple):
    """A document passes if ``measure`` lies between ``low`` and ``high``, or if it has fewer than ``from_words`` words."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None
    from_words: int = 0


RULES = (
    Rule("word_length", "mean_word_chars", low=2, high=15),
    Rule("symbols", "symbols_per_word", high=0.1),
    Rule("exclamations", "exclamations_per_word", high=0.3),
    Rule("repeated_lines", "dup_line_share", high=0.5),
    Rule("stop_words", "stop_word_share", low=0.005, high=0.8, from_words=50),
)


def _count_of(characters: str) -> Column:
    """How many characters of the text belong to a regular expression's character class."""
    return F.length(F.regexp_replace("text", f"[^{characters}]++", "")).cast("long")


def _with_counts(docs: DataFrame) -> DataFrame:
    """Add what the rules count, in steps so that each array is made once."""
    i = F.sequence(F.lit(0), F.size("words") - _WINDOW)
    grams = F.transform(i, lambda k: F.xxhash64(*(F.get("words", k + n) for n in range(_WINDOW))))
    docs = (
        docs.withColumn("text", F.coalesce("text", F.lit("")))
        .withColumn("words", F.regexp_extract_all("text", F.lit(f"[^{_SPACE}]++"), F.lit(0)))
        .withColumn("lines", F.filter(F.split("text", "\n", -1), lambda x: x.rlike(f"[^{_SPACE}]")))
        .withColumn("grams", F.when(F.size("words") >= _WINDOW, grams))
    )
    # Most texts repeat no window; only the others are sorted to find which words repeated windows cover.
    again = F.size(F.array_distinct("grams")) < F.size("grams")
    docs = docs.withColumn("ordered", F.when(again, F.sort_array(F.transform("grams", lambda g, k: F.struct(g.alias("g"), k.alias("at"))))))

    def same(x: Column, k: Column) -> Column:
        return F.coalesce(F.get("ordered", k)["g"] == x["g"], F.lit(False))

    at = F.transform(F.filter("ordered", lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["at"])
    docs = docs.withColumn("places", F.sort_array(at))
    covered = F.aggregate(
        "places", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, p: F.struct((a["n"] + p + _WINDOW - F.greatest(a["end"], p)).alias("n"), (p + _WINDOW).alias("end")), lambda a: a["n"])
    counts = {
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_symbols": _count_of("#*$%&|<>"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
        "n_exclamations": _count_of("!"),
        "n_stop_words": F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))),
        "n_lines": F.size("lines"),
        "n_other_script": F.when(F.col("text").rlike(r"[^\x00-\x{2FF}]"), _count_of(r"\p{L}\p{M}&&\P{IsLatin}")).otherwise(0),
    }
    # Behind this generator, a later filter on the verdict can't make Spark count anew for each condition.
    once = F.explode(F.array(F.struct(*(value.alias(name) for name, value in counts.items()))))
    return docs.select("doc_id", once.alias("counts")).select("doc_id", "counts.*")


def _measures() -> dict[str, Column]:
    """What rules compare, by name. The lengths and stop words known here are those of Latin scripts: other texts have none, which breaks no rule."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    latin = F.when(2 * F.col("n_other_script") <= F.col("word_chars"), 1.0)
    return {
        "mean_word_chars": latin * F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "exclamations_per_word": F.col("n_exclamations") / words,
        "dup_line_share": F.col("n_dup_lines") / lines,
        "stop_word_share": latin * F.col("n_stop_words") / words,
    }


def failed_rules(rules: tuple[Rule, ...] = RULES) -> Column:
    """The names of the rules that a document breaks, from its counts."""
    measures, broken = _measures(), []
    for rule in rules:
        value, outside = measures[rule.measure], F.lit(False)
        if rule.low is not None:
            outside = outside | (value < rule.low)
        if rule.high is not None:
            outside = outside | (value > rule.high)
        broken.append(F.when(outside & (F.col("n_words") >= rule.from_words), F.lit(rule.name)))
    return F.array_compact(F.array(*broken))


def quality_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Judge every document: its counts, ``base_failed``, ``failed_rules`` and ``kept``.

    ``base_failed`` marks texts of fewer than 10 words, or with over 20 % of
    their words in five-word windows that the text repeats. ``kept`` is true
    where neither that nor a rule of the table fails. Word lengths and stop
    words are judged only where at most half of a text's word characters belong
    to other scripts than Latin. A null text has no words
    and is not kept. Each input row gives one row; null or repeated ids stay.
    Other columns are ignored, whatever their names.
    """
    own = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = _with_counts(own).select("doc_id", *counts, base.alias("base_failed"), failed_rules(rules).alias("failed_rules"))
    return judged.select("doc_id", *counts, "base_failed", (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"), "failed_rules")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules(spark.read.parquet(f"{data_dir}/documents.parquet"))
