"""Find personal data: fixed patterns, and identifiers that stand where such data usually stands.

Everything here is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panenlake.llm.blocks import stored

#: Patterns never start inside a run that an earlier start already failed on, so long runs take linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "other": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{8,}+",
}
KINDS = ("email", "ip", "card", "phone")
#: What a text must hold for a pattern to be worth a search.
_NEEDS = {"email": "@", "phone": "+"}
ROUNDS = 3
MIN_CONFIDENCE = 0.6
MIN_SEEDS = 5


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the Luhn sum of up to 19 digits ends in 0."""
    backwards = F.split(F.reverse(digits), "")
    values = F.transform(F.filter(backwards, lambda c: c != "").cast("array<int>"),
                         lambda d, i: F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda a, d: a + d) % 10 == 0


def _valid(kind: Column, value: Column) -> Column:
    part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    n = F.length(_digits(value))
    return (
        F.when(kind == "ip", value.rlike(rf"^{part}(?:\.{part}){{3}}$"))
        .when(kind == "card", F.when(n.between(16, 19), _luhn(_digits(value))).otherwise(False))
        .when(kind == "phone", n.between(8, 15))
        .otherwise(True)
    )


def _matches(kind: str) -> Column:
    """A text's matches of one pattern, in order, each with the text since the last as its length and its last 40 characters."""
    pattern = PATTERNS[kind]
    gaps = F.transform(F.split("text", pattern, -1), lambda g: F.struct(F.length(g).alias("skipped"), F.right(g, F.lit(40)).alias("before")))
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    pairs = F.transform(F.filter(F.arrays_zip(gaps.alias("gap"), found.alias("value")), lambda m: m["value"].isNotNull()), lambda m: F.struct(
        F.lit(kind).alias("kind"), m["gap"]["skipped"].alias("skipped"), m["gap"]["before"].alias("before"), m["value"].alias("value")))
    needs = F.contains(F.col("text"), F.lit(_NEEDS[kind])) if kind in _NEEDS else F.col("text").rlike("[0-9]")
    return F.when(needs, F.transform(pairs, lambda m, i: m.withField("nth", i)))


def find_spans(docs: DataFrame) -> DataFrame:
    """One row for each match: row, doc_id, kind, start, end, value, before; and one without a kind for each document.

    Places count characters from 0; ``end`` is the first character after the
    match. ``row`` tells input rows apart whatever their ids are.
    """
    none = F.array().cast("array<struct<kind: string, skipped: int, before: string, value: string, nth: int>>")
    found = docs.withColumn("row", F.monotonically_increasing_id())
    for kind in PATTERNS:
        found = found.withColumn(f"of_{kind}", F.coalesce(_matches(kind), none))
    found = found.select("row", "doc_id", F.explode_outer(F.concat(*(f"of_{kind}" for kind in PATTERNS))).alias("m"))
    found = found.select("row", "doc_id", "m.*")
    sofar = Window.partitionBy("row", "kind").orderBy("nth")
    end = F.sum(F.col("skipped") + F.length("value")).over(sofar)
    found = found.withColumn("end", end).withColumn("start", F.col("end") - F.length("value"))
    return found.withColumn("valid", _valid(F.col("kind"), F.col("value"))).select("row", "doc_id", "kind", "start", "end", "value", "before", "valid")


def _pattern() -> Column:
    """The last word before a value, with the marks and spaces between them."""
    return F.lower(F.regexp_replace(F.regexp_extract("before", r"(\p{L}*[^\p{L}]*)$", 1), r"\s+", " "))


def _graph(spans: DataFrame) -> DataFrame:
    """Links between the words before a value (its pattern) and the value (an instance); known data are seeds."""
    seeds = F.col("kind") != "other"
    return spans.select(_pattern().alias("pattern"), F.lower("value").alias("value"), seeds.alias("seed")).where("pattern <> ''").distinct()


def trusted_patterns(spans: DataFrame, rounds: int = ROUNDS, min_confidence: float = MIN_CONFIDENCE, min_seeds: int = MIN_SEEDS) -> DataFrame:
    """Patterns that mostly stand before personal data: pattern, confidence.

    A pattern is as good as its instances on average, and an instance that is
    no seed as good as its patterns on average; each round passes scores once
    along the graph. Patterns need ``min_seeds`` different seeds.
    """
    graph = stored(_graph(spans), "pattern-graph")
    scored = graph.withColumn("score", F.col("seed").cast("double"))
    for _ in range(rounds):
        patterns = stored(scored.groupBy("pattern").agg((F.sum("score") / (F.count("*") + 1)).alias("confidence"), F.count_if("seed").alias("seeds")), "patterns")
        values = graph.where("not seed").join(patterns, "pattern").groupBy("value").agg(F.avg("confidence").alias("likely"))
        scored = graph.join(values, "value", "left").withColumn("score", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("likely", F.lit(0.0))))
    return patterns.where((F.col("confidence") >= min_confidence) & (F.col("seeds") >= min_seeds)).select("pattern", "confidence")


def find_private_data(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Every document's personal data: doc_id and ``found``, an array of (kind, start, end, value).

    E-mail addresses, IP addresses, payment cards and phone numbers are found
    by their form. They are the seeds from which patterns are learned: the word
    before a value. Patterns that mostly stand before personal data mark other
    identifiers (eight characters or more, a digit among them) as ``other``,
    unless they overlap what is known. A null text counts as empty and finds
    nothing. Each input row gives one row; null or repeated ids stay. Other
    columns are ignored.
    """
    own = docs.select(docs[doc_id].alias("doc_id"), F.coalesce(docs[text], F.lit("")).alias("text"))
    spans = stored(find_spans(own), "spans")
    valid = spans.where("valid and kind is not null")
    # An identifier overlaps known data if some known span starts before its end and ends after its start.
    earlier = Window.partitionBy("row").orderBy("start", F.col("kind") == "other").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("row").orderBy("start", F.col("kind") == "other").rowsBetween(1, Window.unboundedFollowing)
    known = F.col("kind") != "other"
    free = (F.coalesce(F.max(F.when(known, F.col("end"))).over(earlier), F.lit(0)) <= F.col("start")) & (
        F.coalesce(F.min(F.when(known, F.col("start"))).over(later), F.col("end")) >= F.col("end"))
    valid = stored(valid.withColumn("free", free).where((F.col("kind") != "other") | F.col("free")), "valid-spans")
    new = valid.where("kind = 'other'").withColumn("pattern", _pattern()).join(trusted_patterns(valid), "pattern")
    columns = ["row", "doc_id", "kind", "start", "end", "value"]
    everyone = spans.select("row", "doc_id").distinct().withColumns({"kind": F.lit(None).cast("string"), "start": F.lit(None).cast("long"),
                                                                    "end": F.lit(None).cast("long"), "value": F.lit(None).cast("string")})
    every = valid.where("kind <> 'other'").select(columns).unionByName(new.select(columns)).unionByName(everyone)
    order = F.array_position(F.array(*(F.lit(k) for k in PATTERNS)), F.col("kind"))
    span = F.when(F.col("kind").isNotNull(), F.struct(order.alias("nth"), "start", "end", "kind", "value"))
    found = every.groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.sort_array(F.collect_list(span)).alias("found"))
    return found.select("doc_id", F.transform("found", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"))).alias("found"))


def mask_private_data(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with each piece of personal data in ``text`` replaced by its kind, as in ``<email>``.

    Pieces that overlap are replaced together, under the first one's kind. Other
    columns, null texts and the number of rows stay as they are.
    """
    keyed = docs.withColumn("_text_key", F.xxhash64(doc_id, text))
    found = find_private_data(keyed.select("_text_key", text), text, "_text_key").where(F.size("found") > 0)
    found = found.groupBy(F.col("doc_id").alias("_text_key")).agg(F.first("found").alias("_found"))
    spans = F.sort_array(F.transform("_found", lambda s: F.struct(s["start"].cast("int").alias("start"), s["end"].cast("int").alias("end"), s["kind"].alias("kind"))))
    whole = F.col(text)

    def add(done: Column, span: Column) -> Column:
        skipped = F.concat(done["out"], F.substring(whole, done["at"] + 1, span["start"] - done["at"]), F.lit("<"), span["kind"], F.lit(">"))
        return F.struct(F.when(span["start"] >= done["at"], skipped).otherwise(done["out"]).alias("out"), F.greatest(done["at"], span["end"]).alias("at"))

    masked = F.aggregate(spans, F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), add,
                         lambda done: F.concat(done["out"], F.substring(whole, done["at"] + 1, F.length(whole))))
    return keyed.join(found, "_text_key", "left").withColumn(text, F.when(F.col("_found").isNull(), whole).otherwise(masked)).select(docs.columns)


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def private_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_private_data(spark.read.parquet(f"{data_dir}/documents.parquet"))

    def only(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("found", lambda s: s["kind"] != "other")
    return found.select("doc_id", *(only(kind).alias(f"n_{kind}") for kind in KINDS), F.sha2(_written(base), 256).alias("base_sha256"), _written(F.col("found")).alias("spans"))
