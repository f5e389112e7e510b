"""Rebuild conversations from messages that quote each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panenlake.llm.blocks import stored

#: Writers of a single key that are all compared with a message that quotes it; of more, the latest earlier one is.
FEW = 8
_SPANS = 64
_MARKS = r"^[ \t]*((?:>[ \t]?)*)"


def _paragraphs(text: Column) -> Column:
    """A message's paragraphs, in order: how deep each is quoted, and its text without quote marks.

    Lines of one depth belong together until an empty line or another depth.
    """
    lines = F.transform(F.split(F.translate(text, "\u0001\u0002\u0003", ""), r"\r?\n", -1), lambda x: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(x, _MARKS, 1), "[^>]", "")).alias("depth"), F.regexp_replace(x, _MARKS, "").alias("line")))
    # Each line tells where a paragraph starts; joined and split again, the lines form paragraphs in linear time.
    starts = F.transform(lines, lambda x: F.when(x["line"].rlike(r"^\s*$"), "\u0001").otherwise(
        F.concat(F.lit("\u0002"), x["depth"].cast("string"), F.lit("\u0003"), x["line"])))
    runs = F.regexp_replace(F.array_join(starts, "\n"), "\u0002([0-9]+)\u0003([^\n]*+)(?=\n\u0002(?!\\1\u0003))", "\u0002$1\u0003$2\n\u0001")
    parts = F.filter(F.split(runs, "\u0001\n?"), lambda p: F.contains(p, F.lit("\u0002")))
    return F.transform(parts, lambda p: F.struct(
        F.regexp_extract(p, "\u0002([0-9]+)\u0003", 1).cast("int").alias("depth"),
        F.rtrim(F.regexp_replace(p, "\u0002[0-9]+\u0003", ""), F.lit("\n")).alias("passage")))


def _normal(passage: Column) -> Column:
    """A digest of a passage's words, whatever their case, line breaks and spacing."""
    return F.md5(F.trim(F.regexp_replace(F.lower(passage), r"\s+", " ")))


def link_quotations(messages: DataFrame, text: str = "text", message_id: str = "message_id") -> DataFrame:
    """Order messages into conversations by what they quote, and remove the quotes.

    ``messages`` are numbered in the order they were sent. Lines that begin
    with ``>`` are quoted, once for each mark. A reply answers the earlier message that wrote
    most of the passages it quotes once; of several, the one that itself quotes
    most of what the reply quotes deeper, then the latest. Deeper quotes stand in
    for quotes of one mark that nobody wrote, as when a message is missing.

    Passages such as greetings have many writers, but few of them wrote all that
    a reply quotes. The latest earlier message that did is always compared,
    however many wrote each passage. So are all writers of any passage, or two
    in a row, with up to ``FEW``, and the latest earlier one of any other.

    Returns one row for each message: conversation_id (its first message),
    depth (replies between them), message_id, parent_id, text without quotes,
    role if there is such a column. Sorted by the first three, conversations
    read in the order of replies. A null text is empty and starts its own
    conversation. Rows without an id are dropped, and of rows that repeat an id
    the one with the greatest text stays. Other columns are ignored.
    """
    role = messages["role"] if "role" in messages.columns else F.lit(None).cast("string")
    own = messages.select(messages[message_id].cast("long").alias("message_id"), role.alias("role"), F.coalesce(messages[text], F.lit("")).alias("text"))
    own = own.where("message_id is not null").groupBy("message_id").agg(F.max(F.struct("text", "role")).alias("m")).select("message_id", "m.*")
    parsed = stored(own.select("message_id", "role", _paragraphs(F.col("text")).alias("parts")), "paragraphs")
    parents = _parents(parsed)
    tree = stored(parsed.select("message_id").join(parents, "message_id", "left"), "replies")
    text_now = F.array_join(F.transform(F.filter("parts", lambda p: p["depth"] == 0), lambda p: p["passage"]), "\n\n")
    placed = _roots(tree).join(tree, "message_id").join(parsed.select("message_id", "role", text_now.alias("text")), "message_id")
    return placed.select("conversation_id", "depth", "message_id", "parent_id", "role", "text")


def _parents(parsed: DataFrame) -> DataFrame:
    """The message that each reply answers: message_id, parent_id."""
    said = stored(parsed.select("message_id", F.posexplode("parts").alias("at", "p")).select("message_id", "at", "p.depth", _normal(F.col("p.passage")).alias("passage")), "passages")
    following = F.lead("passage").over(Window.partitionBy("message_id", "depth").orderBy("at"))
    pairs = said.select("message_id", "depth", F.concat("passage", following).alias("key")).where("key is not null")
    single = said.select("message_id", "depth", F.col("passage").alias("key")).unionByName(pairs).distinct()
    # What a message holds down to each depth, which a reply that quotes it in whole holds one mark deeper.
    levels = said.groupBy("message_id", "depth").agg(F.array_join(F.sort_array(F.collect_set("passage")), "").alias("level"))
    down = Window.partitionBy("message_id").orderBy("depth")

    def whole(rows: DataFrame, marks: int) -> DataFrame:
        digest = F.xxhash64("level", F.col("depth") - marks).cast("decimal(20,0)")
        return rows.select("message_id", F.lit(marks).alias("depth"), F.sum(digest).over(down).cast("string").alias("key"))

    together, wrote_all = _together(said)
    writers = single.where("depth = 0").unionByName(whole(levels, 0)).select("key", "message_id").unionByName(wrote_all)
    quotes = single.where("depth > 0").unionByName(whole(levels.where("depth > 0"), 1)).select("key", "message_id", "depth").unionByName(together)
    candidates = _earlier_writers(writers, quotes, parsed).select("message_id", "depth", "writer").distinct()

    held = said.groupBy("message_id").agg(F.collect_set(F.struct("depth", "passage")).alias("held"))
    both = candidates.join(held.withColumnRenamed("held", "quoted"), "message_id").join(held.select(F.col("message_id").alias("writer"), "held"), "writer")
    raised = F.expr("transform(filter(quoted, q -> q.depth >= depth), q -> struct(q.depth - depth as depth, q.passage as passage))")
    both = both.select("message_id", "depth", "writer", F.array_intersect(raised, "held").alias("shared"))
    direct = F.size(F.filter("shared", lambda p: p["depth"] == 0))
    best = F.max(F.struct((-F.col("depth")).alias("near"), direct.alias("direct"), F.size("shared").alias("all"), "writer"))["writer"]
    return both.where(direct > 0).groupBy("message_id").agg(best.alias("parent_id"))


def _together(said: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A key for all that a message quotes at one depth (key, message_id, depth), and who wrote all of it (key, message_id).

    Each distinct set of passages is looked up once, whatever the number of
    replies that quote it, among the writers of its rarest passage.
    """
    sets = said.where("depth > 0").groupBy("message_id", "depth").agg(F.sort_array(F.collect_set("passage")).alias("quoted")).where(F.size("quoted") > 1)
    sets = stored(sets.withColumn("key", F.md5(F.array_join("quoted", " "))), "quoted-sets")
    wrote = said.where("depth = 0").select("passage", "message_id").distinct()
    counts = wrote.groupBy("passage").agg(F.count("*").alias("n"))
    members = sets.select("key", "quoted").dropDuplicates(["key"]).select("key", F.size("quoted").alias("size"), F.explode("quoted").alias("passage"))
    # A passage that nobody wrote leaves its set without writers.
    known = stored(members.join(counts, "passage"), "set-members")
    rarest = known.groupBy("key", "size").agg(F.min(F.struct("n", "passage"))["passage"].alias("passage"), F.count("*").alias("found")).where("found = size")
    likely = rarest.join(wrote, "passage").select("key", "size", "message_id")
    held = likely.join(known.select("key", "passage"), "key").join(wrote, ["passage", "message_id"])
    wrote_all = held.groupBy("key", "size", "message_id").agg(F.count("*").alias("held")).where("held = size").select("key", "message_id")
    return sets.select("key", "message_id", "depth"), wrote_all


def _earlier_writers(writers: DataFrame, quotes: DataFrame, messages: DataFrame) -> DataFrame:
    """Earlier writers of each quoted key: all if they are few, else the latest.

    Messages are dealt into spans of ids, so the rows of a frequent key are
    searched in many tasks; only its last writer in each span is carried on.
    """
    bounds = sorted({int(b) for b in messages.approxQuantile("message_id", [n / _SPANS for n in range(1, _SPANS)], 0.2 / _SPANS)})
    span = sum(((F.col("message_id") >= b).cast("int") for b in bounds), F.lit(0))
    rows = writers.withColumns({"depth": F.lit(None).cast("int"), "writer": F.col("message_id")}).unionByName(
        quotes.withColumn("writer", F.lit(None).cast("long"))).withColumn("span", span)
    rows = stored(rows, "quoted-keys")
    before = Window.partitionBy("key", "span").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    spans = rows.groupBy("key", "span").agg(F.max("writer").alias("last"))
    carried = spans.select("key", "span", F.max("last").over(Window.partitionBy("key").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    latest = rows.withColumn("near", F.max("writer").over(before)).where("depth is not null").join(carried, ["key", "span"])
    latest = latest.select("message_id", "depth", F.coalesce("near", "carried").alias("writer")).where("writer is not null")

    rank = F.row_number().over(Window.partitionBy("key", "span").orderBy("message_id"))
    some = rows.where("writer is not null").select("key", "span", "message_id", "writer").withColumn("rank", rank).where(F.col("rank") <= FEW + 1)
    few = some.groupBy("key").agg(F.collect_list("writer").alias("writers")).where(F.size("writers").between(2, FEW))
    every = rows.where("depth is not null").select("key", "message_id", "depth").join(few, "key").select("message_id", "depth", F.explode("writers").alias("writer"))
    return latest.unionByName(every.where("writer < message_id"))


def _roots(tree: DataFrame) -> DataFrame:
    """Each message's first ancestor and its distance, doubling the reach of every message in each pass."""
    at = tree.select("message_id", F.coalesce("parent_id", "message_id").alias("conversation_id"), F.col("parent_id").isNotNull().cast("long").alias("depth"))
    while True:
        far = at.select(F.col("message_id").alias("conversation_id"), F.col("conversation_id").alias("beyond"), F.col("depth").alias("more"))
        at = stored(at.join(far, "conversation_id").select("message_id", F.col("beyond").alias("conversation_id"), (F.col("depth") + F.col("more")).alias("depth"),
                                                           (F.col("more") > 0).alias("moved")), "ancestors")
        if at.where("moved").isEmpty():
            return at.drop("moved")
