"""Mix text sources to target weights.

Every document gets a hash-random key. A range sort by source and key with
distributed prefix sums gives each document its place among its source's
words, and the mix takes words from the front until the source's exact budget
is used, going round again where the budget exceeds the source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.ordered import running_totals
from revlens.llm.rows import numbered_copies, row_key
from revlens.session import materialize

WEIGHTS = (5, 2, 1)      # by rank of the source name, repeating
MOST_REPEATS = 3


def word_count(text: str | Column) -> Column:
    """Number of words: runs of characters other than space and tab to carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, repeats: int = MOST_REPEATS) -> DataFrame:
    """Add `target` to a table of `source`, `source_size`, and `size_before` in source order.

    The targets share the sum of all sizes by weight. A target stops at
    `repeats` times its source's size, and what it leaves is shared by the
    others in the same way until none is above. Only sums reach the driver.
    """
    ranked = materialize(running_totals(sources.withColumn("one", F.lit(1).cast("long")), [F.col("source").asc_nulls_last()],
                                        ["one", "source_size"]), "sources")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("cum_one") - 1) % len(weights) + 1).cast("int"))
    weighed = ranked.select("source", "source_size", (F.col("cum_source_size") - F.col("source_size")).alias("size_before"),
                            weight.alias("weight"), (F.col("source_size") * float(repeats)).alias("most"))
    total = float(weighed.agg(F.sum("source_size")).first()[0] or 0)
    level, stopped = 0.0, -1
    while total:
        above = F.col("weight") * level >= F.col("most") if stopped >= 0 else F.lit(False)
        n, taken, free = weighed.agg(F.count(F.when(above, 1)), F.coalesce(F.sum(F.when(above, F.col("most"))), F.lit(0.0)),
                                     F.coalesce(F.sum(F.when(~above, F.col("weight"))), F.lit(0.0))).first()
        if n == stopped or not free:
            break
        stopped, level = n, (total - taken) / free
    return weighed.select("source", "source_size", "size_before",
                          F.least(F.col("weight") * level, F.col("most")).alias("target"))


def mix_sources(documents: DataFrame, weights: Sequence[float] = WEIGHTS, repeats: int = MOST_REPEATS, seed: int = 1) -> DataFrame:
    """Words the mix takes of every document, one row per input row.

    Returns `doc_id`, `text_key` (xxhash64 of the text), `size` (words),
    `source_size`, `target` (both of its source) and `taken` (words, repeats
    counted). The document in which a source's budget ends is taken in part,
    from its start. Sources are ranked by code point, NULL last; NULL, empty
    and wordless texts have size 0 and are taken 0 times. The same rows give
    the same mix however they are partitioned.
    """
    rows = materialize(documents.select(F.col("doc_id").cast("long"), "source", F.xxhash64("text").alias("text_key"),
                                        word_count("text").alias("size")), "sizes")
    sources = materialize(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, repeats), "targets")
    drawn = rows.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text_key"))
    placed = running_totals(drawn, [F.col("source").asc_nulls_last(), "draw", "doc_id", "text_key"], ["size"])
    with_target = placed.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    budget = F.round("target").cast("long")
    rounds = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - rounds * F.col("source_size") - (F.col("cum_size") - F.col("size") - F.col("size_before"))
    taken = rounds * F.col("size") + F.greatest(F.lit(0).cast("long"), F.least(F.col("size"), rest))
    return with_target.select("doc_id", "text_key", "size", "source_size", "target", taken.cast("long").alias("taken"))


def first_words(text: str | Column, words: str | Column) -> Column:
    """The start of a text up to the end of its given number of words."""
    pieces = F.split(text, "(?<=[^\\x20\\x09-\\x0D])(?=[\\x20\\x09-\\x0D])")
    return F.array_join(F.slice(pieces, 1, words), "")


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mixed corpus: documents repeated, cut or left out as `mix_sources` decides.

    Keeps the columns and their order. A NULL or wordless text has nothing to
    take and is left out.
    """
    taken = mix_sources(documents, **options).where("taken > 0").groupBy(*row_key(text_key="text_key")).agg(
        F.first("size").alias("size"), F.sum("taken").alias("taken"))       # repeated rows are one text with a larger share
    met = numbered_copies(documents).where("copy = 1").join(taken, ["id_key", "text_key"])
    full = F.array_repeat(F.lit(0), F.floor(F.col("taken") / F.col("size")).cast("int"))
    rest = (F.col("taken") % F.col("size")).cast("int")
    copies = met.select("row", F.explode(F.concat(full, F.when(rest > 0, F.array(rest)).otherwise(F.array().cast("array<int>")))).alias("words"))
    row, whole = F.col("row"), F.col("words") == 0
    text = F.when(whole, row["text"]).otherwise(first_words(row["text"], "words"))
    changed = {"text": text, "n_chars": F.when(whole, row["n_chars"]).otherwise(F.length(text)) if "n_chars" in documents.columns else None}
    return copies.select(*[changed.get(c, row[c]).alias(c) for c in documents.columns])
