"""Token totals by source, language and tokenizer, kept up to date by batches of changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panenlake.llm.word_ids import counted

KEYS = ["source", "lang", "tokenizer"]
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(docs: DataFrame, path: str, version: str, spaces: bool = True, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Tokens of every text under the tokenizer file ``path``: doc_id, source, lang, tokenizer, tokens.

    Null texts have none. ``source`` and ``lang`` are carried along; ``spaces``
    says whether the tokenizer keeps white space.
    """
    own = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs["source"], docs["lang"], docs[text].alias("text"))
    tokens = counted(own, path, spaces, "doc_id long, source string, lang string, tokens long")
    return tokens.select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"), "tokens")


def signed(changes: DataFrame) -> DataFrame:
    """Changes as signed amounts: source, lang, tokenizer, documents, tokens.

    ``changes`` has ``change`` (insert, delete or revise), the keys, ``tokens``
    and ``old_tokens``. A delete takes ``tokens`` away; a revision, of the text
    or of how it was counted, adds ``tokens`` less ``old_tokens``. Null counts
    are 0, null keys a group of their own; rows of any other change have no effect.
    """
    tokens, old = F.coalesce("tokens", F.lit(0)), F.coalesce("old_tokens", F.lit(0))
    sign = F.when(F.col("change") == "insert", 1).when(F.col("change") == "delete", -1).otherwise(0)
    amount = F.when(F.col("change") == "revise", tokens - old).otherwise(sign * tokens)
    return changes.select(*KEYS, sign.cast("long").alias("documents"), amount.cast("long").alias("tokens"))


def commit_batch(changes: DataFrame, folder: str, batch: int) -> None:
    """Add one batch of changes to the totals in ``folder``.

    A batch leaves its own signed totals under its number. Committing it again,
    after a failure or by mistake, replaces them, so it never counts twice.
    Batches may arrive in any order. A batch without rows leaves no totals.
    """
    totals = signed(changes).groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    totals.coalesce(1).write.mode("overwrite").parquet(f"{folder}/batch={int(batch)}")


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals after all committed batches: source, lang, tokenizer, documents, tokens. Groups that came to nothing are left out."""
    batches = spark.read.schema(TOTALS).parquet(folder)
    totals = batches.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return totals.where("documents <> 0 or tokens <> 0")
