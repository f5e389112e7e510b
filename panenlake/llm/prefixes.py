"""The trie of all conversations: which beginnings they share, and what training on each only once would save.

Every beginning of a conversation gets a digest. A count-min sketch of all
digests never counts too few, so where it says one, a single conversation
begins that way: such nodes, the tails of conversations, are finished where they
are. Only beginnings that may be shared are shuffled and grouped exactly.

Each node belongs to its conversation with the smallest id. What a subtree adds
up is then the sum of what its members bring along, so one grouping replaces a
walk up the trie: a member brings a leaf if it owns the last node of its own
that nothing follows, and the words of all turns that another conversation owns.

Turns are dealt by range and their digests carried over from one task to the
next, so that even one huge conversation spreads over many tasks.
"""

from __future__ import annotations

import hashlib
from itertools import groupby

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panenlake.llm.blocks import stored
from panenlake.llm.sketch import counted, may_hold

#: A beginning's digest is a polynomial in this base, modulo a prime, of its turns' MD5 sums.
_BASE, _PRIME = 0x9E3779B97F4A7C15F39CC0605CEDC835, (1 << 127) - 1
ROOT = bytes(16)
_WALKED = "part int, conv_id long, depth long, node binary, parent binary, before long, words long, more boolean"


def _walk(batches):
    """Number a task's sorted turns and digest each conversation's beginnings, as if none began in another task."""
    part, last = TaskContext.get().partitionId(), None
    conv, depth, digest, before = None, 0, 0, 0
    for batch in batches:
        rows = []
        for conv_id, key, words in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if last:
                rows.append({**last, "more": conv_id == conv})
            if conv_id != conv:
                conv, depth, digest, before = conv_id, 0, 0, 0
            parent, digest = digest, (digest * _BASE + int.from_bytes(key)) % _PRIME
            depth += 1
            last = {"part": part, "conv_id": conv, "depth": depth, "node": digest.to_bytes(16), "parent": parent.to_bytes(16), "before": before, "words": words}
            before += words
        yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)
    if last:
        yield pa.RecordBatch.from_pylist([{**last, "more": False}], schema=_ARROW)


_ARROW = pa.schema([("part", pa.int32()), ("conv_id", pa.int64()), ("depth", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()),
                    ("before", pa.int64()), ("words", pa.int64()), ("more", pa.bool_())])


def _after(start: bytes, depth: int, rest: bytes) -> bytes:
    """The digest of a beginning followed by ``depth`` turns whose own digest is ``rest``."""
    return ((int.from_bytes(start) * pow(_BASE, depth, _PRIME) + int.from_bytes(rest)) % _PRIME).to_bytes(16)


def _carried(walked: DataFrame) -> tuple[dict, dict]:
    """What the first conversation of a part has behind it in earlier parts, and the turns after which a later part goes on.

    One row for each part comes to the driver.
    """
    state = F.struct("conv_id", "depth", "node", (F.col("before") + F.col("words")).alias("words"))
    parts = walked.groupBy("part").agg(F.min("conv_id").alias("first"), F.max(state).alias("last")).orderBy("part").collect()
    behind, going_on, state = {}, {}, None
    for i, (part, first, (conv, depth, node, words)) in enumerate(parts):
        if i and state[0] == first:
            behind[part] = state
            going_on[parts[i - 1].part] = parts[i - 1].last[:2]
            if conv == first:
                node, depth, words = _after(state[2], depth, node), state[1] + depth, state[3] + words
        state = conv, depth, bytes(node), words
    return behind, going_on


def _placed(walked: DataFrame) -> DataFrame:
    """Turns with their true depth and digests, once it is known what lies in other parts."""
    behind, going_on = _carried(walked)
    spread = pa.array({conv for conv, *_ in [*behind.values(), *going_on.values()]}, pa.int64())

    def place(batches):
        for batch in batches:
            yield batch.filter(pc.invert(pc.is_in(batch["conv_id"], spread)))
            rows = batch.filter(pc.is_in(batch["conv_id"], spread)).to_pylist()
            for row in rows:
                row["more"] |= going_on.get(row["part"]) == (row["conv_id"], row["depth"])
                conv, depth, node, words = behind.get(row["part"], (None, 0, ROOT, 0))
                if conv == row["conv_id"]:
                    row["node"], row["parent"] = _after(node, row["depth"], row["node"]), _after(node, row["depth"] - 1, row["parent"])
                    row["depth"] += depth
                    row["before"] += words
            yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)

    return walked.mapInArrow(place, _WALKED)


def _beginnings(turns: DataFrame) -> DataFrame:
    """Every turn with the digest of the beginning that it ends, and whether that may be shared."""
    empty = {name: F.coalesce(F.col(name), F.lit("")) for name in ("role", "text")}
    key = F.unhex(F.md5(F.concat(F.length(empty["role"]).cast("string"), F.lit(":"), empty["role"], empty["text"]).cast("binary")))
    n_words = F.regexp_count(empty["text"], F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    light = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", key.alias("key"), n_words.alias("words"))
    order = ["conv_id", "turn", "key"]
    ranged = light.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "key", "words")
    walked = stored(_placed(stored(ranged.mapInArrow(_walk, _WALKED), "walked-turns")), "placed-turns")

    bits = walked.sparkSession.sparkContext.broadcast(counted(walked.select(F.xxhash64("node")), walked.count(), 2))

    @F.pandas_udf("boolean")
    def shared(keys: pd.Series) -> pd.Series:
        return pd.Series(may_hold(bits.value, keys.to_numpy()))

    marked = walked.withColumns({"shared": shared(F.xxhash64("node")), "shared_parent": shared(F.xxhash64("parent")) | (F.col("depth") == 1)})
    return stored(marked, "marked-turns")


def _fingerprints(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids, ascending and joined by commas, of the conversations that end at each node.

    Ids are sorted by range and joined piece by piece, so that a node at which
    very many conversations end is one short row for each piece of its list.
    """

    def pieces(batches):
        for batch in batches:
            rows = zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist())
            found = [(node, [c for _, c in own]) for node, own in groupby(rows, key=lambda row: row[0])]
            yield pa.RecordBatch.from_pydict({"node": [n for n, _ in found], "first": [own[0] for _, own in found], "ids": [",".join(map(str, own)) for _, own in found]})

    def digest(batches):
        node, state = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
                if key == node:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done.append((node, state.hexdigest()))
                node, state = key, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pydict({"node": pa.array([n for n, _ in done], pa.binary()), "ends_sha256": pa.array([d for _, d in done], pa.string())})
        if state:
            yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [state.hexdigest()]})

    listed = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(pieces, "node binary, first long, ids string")
    return listed.repartition("node").sortWithinPartitions("node", "first").select("node", "ids").mapInArrow(digest, "node binary, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one included.

    ``turns`` has conv_id, turn, role and text; ``conversations`` lists conv_ids
    besides, to count those without turns. Columns: conv_id (the smallest whose
    conversation begins so), depth (turns), parent_conv_id, n_convs, n_children,
    n_leaves and saved_tokens (of the whole subtree; words that are not trained on
    again if each node is read once), ends_sha256 (of the ids that end here).

    Turns go by ``turn``, nulls first, and equal ones in a fixed order; repeated
    rows are turns of their own. Null roles and texts count as empty ones. Turns
    without a conv_id are left out, and other columns are ignored. Without any
    conversation there is no node.
    """
    ids = turns.select("conv_id") if conversations is None else conversations.select("conv_id").union(turns.select("conv_id"))
    ids = stored(ids.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct(), "conversation-ids")
    n_convs, smallest = ids.agg(F.count("*"), F.min("conv_id")).first()
    steps = _beginnings(turns)

    rows = steps.where("shared")
    nodes = rows.groupBy("node").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("owner"), F.bool_or("more").alias("grows"),
                                     F.first("depth").alias("depth"), F.first("parent").alias("parent"))
    nodes = stored(nodes, "shared-nodes")
    owned = rows.join(nodes.select("node", "owner", "grows"), "node").withColumn("own", F.col("owner") == F.col("conv_id"))
    # What a conversation brings along: words that others own, and a leaf unless its last node is another's or goes on.
    brought = owned.groupBy("conv_id").agg(F.sum(F.when(F.col("own"), 0).otherwise(F.col("words"))).alias("others"),
                                           F.bool_and(F.col("more") | (F.col("own") & ~F.col("grows"))).alias("leaf"))
    sums = rows.join(brought, "conv_id").groupBy("node").agg(F.sum(F.col("leaf").cast("long")).alias("n_leaves"),
                                                             F.sum(F.greatest(F.col("others") - F.col("before"), F.lit(0))).alias("saved_tokens"))

    alone = steps.where("not shared")
    heads = alone.where("shared_parent")
    children = nodes.select("parent").union(heads.select("parent")).where(F.col("parent") != F.lit(ROOT)).groupBy("parent").agg(F.count("*").alias("n_children"))
    own_end = F.when(F.col("more"), F.sha2(F.lit("").cast("binary"), 256)).otherwise(F.sha2(F.col("conv_id").cast("string").cast("binary"), 256))
    single = {"n_convs": F.lit(1).cast("long"), "n_children": F.col("more").cast("long"), "n_leaves": F.lit(1).cast("long"), "saved_tokens": F.lit(0).cast("long"), "ends_sha256": own_end}
    tails = alone.select("conv_id", "depth", "parent", "shared_parent", *[value.alias(name) for name, value in single.items()])

    no_turns = ids.join(steps.select("conv_id").distinct(), "conv_id", "left_anti").select(F.lit(ROOT).alias("node"), "conv_id")
    ends = stored(_fingerprints(rows.where("not more").select("node", "conv_id").union(no_turns)), "ends")
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    joint = nodes.join(sums, "node").join(children.withColumnRenamed("parent", "node"), "node", "left").join(ends, "node", "left")
    joint = joint.select(F.col("owner").alias("conv_id"), "depth", "parent", F.lit(True).alias("shared_parent"), "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                         "n_leaves", "saved_tokens", F.coalesce("ends_sha256", nothing).alias("ends_sha256"))
    below = joint.union(tails.select(joint.columns))

    # The parent of a first turn is the root, that of a tail's later turns lies in the same conversation; others are looked up.
    known = (F.col("depth") == 1) | ~F.col("shared_parent")
    near = below.where(known).withColumn("parent_conv_id", F.when(F.col("depth") == 1, F.lit(smallest)).otherwise(F.col("conv_id")))
    far = below.where(~known).join(nodes.select(F.col("node").alias("parent"), F.col("owner").alias("parent_conv_id")), "parent", "left")
    far = far.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    below = stored(near.select(columns).union(far.select(columns)), "nodes")

    root_ends = F.coalesce(ends.where(F.col("node") == F.lit(ROOT)).select("ends_sha256").scalar(), nothing)
    root = below.where("depth = 1").agg(F.count("*").alias("n_children"), F.coalesce(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"), F.coalesce(F.sum("saved_tokens"), F.lit(0)).alias("saved_tokens"))
    root = root.withColumns({"conv_id": F.lit(smallest).cast("long"), "depth": F.lit(0).cast("long"), "parent_conv_id": F.lit(None).cast("long"), "n_convs": F.lit(n_convs).cast("long"), "ends_sha256": root_ends})
    return below.union(root.where(F.col("n_convs") > 0).select(columns))
