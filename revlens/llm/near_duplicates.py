"""Near-duplicate documents by b-bit min-hash signatures.

Documents with the same set of word shingles are one node. Nodes that share a
band of their min-hash signature meet in a bucket. Two packed bits of each
minimum estimate their similarity, corrected for chance agreement, and only
nodes that may be similar enough fall into one cluster; texts that merely
share a passage part here, before any text is moved. Inside a cluster, pairs
that could reach the threshold and are not joined yet are compared on their
full sets. Large buckets and clusters are cut into tiles, and every pair of
tiles is a group of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.components import connected_components
from revlens.llm.group_join import join_groups
from revlens.llm.shingles import HASHES, _mix, min_hashes, shingle_set
from revlens.session import materialize

BANDS = 40               # 5 minima in each: a pair at 0.75 shares a band with probability 0.99998
SIMILARITY = 0.75
TILE = 800               # distinct sets compared with each other at once
BUCKET_TILE = 8000       # the same where only signatures are compared
_DOUBT = 5.0             # standard errors allowed below the threshold before a pair is dismissed
_SMALL = 100             # shingles; smaller sets are cheap to compare in full and are
_SMALL_DOUBT = 8.0       # dismissed only from here: a true link is lost less than once in 10**8 times

_PRINTS = ("doc_id long, text_key long, n_shingles long, set_key binary, signature binary, bands array<long>")


def pack_low_bits(minima: np.ndarray) -> bytes:
    """Two bits of every minimum, as two bit planes.

    The minima are scattered first. Their own low bits would agree or differ
    for the same two shingles under all hash functions.
    """
    minima = _mix(minima.astype(np.uint64))
    return np.packbits(minima & 1).tobytes() + np.packbits((minima >> 1) & 1).tobytes()


def _similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of packed signatures, which lie along the last axis.

    Two different minima agree in their two bits once in four times, so the
    share of agreeing positions m is corrected to (m - 1/4) / (3/4).
    """
    half = a.shape[-1] // 2
    differ = np.zeros(np.broadcast_shapes(a.shape[:-1], b.shape[:-1]), np.uint16)
    for k in range(half):
        differ += np.bitwise_count((a[..., k] ^ b[..., k]) | (a[..., half + k] ^ b[..., half + k]))
    return 1 - differ / HASHES / 0.75


def estimate_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of each packed signature in `a` with each in `b`."""
    return _similarity(a[:, None], b[None])


def may_link(likeness: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> np.ndarray:
    """Whether sets of these sizes and this estimated similarity may reach the threshold."""
    smaller, larger = np.minimum(a_sizes, b_sizes), np.maximum(a_sizes, b_sizes)
    chance = SIMILARITY + (1 - SIMILARITY) / 4
    error = np.sqrt(chance * (1 - chance) / HASHES) / 0.75
    return (likeness >= SIMILARITY - np.where(smaller < _SMALL, _SMALL_DOUBT, _DOUBT) * error) & (smaller >= SIMILARITY * larger)


def _signatures(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    packed = column.to_pylist()
    return np.frombuffer(b"".join(packed), np.uint8).reshape(len(packed), -1)


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import xxhash

    for batch in batches:
        rows = {name: [] for name in ("n_shingles", "set_key", "signature", "bands")}
        for text in batch.column("text"):
            shingles = shingle_set(text.as_py())
            rows["n_shingles"].append(len(shingles))
            if not len(shingles):
                for name in ("set_key", "signature", "bands"):
                    rows[name].append(None)
                continue
            minima = min_hashes(shingles)
            rows["set_key"].append(xxhash.xxh3_128_digest(shingles.tobytes()))
            rows["signature"].append(pack_low_bits(minima))
            rows["bands"].append([xxhash.xxh3_64_intdigest(band.tobytes(), seed=k) - 2**63
                                  for k, band in enumerate(minima.reshape(BANDS, -1))])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(rows["n_shingles"], pa.int64()),
             pa.array(rows["set_key"], pa.binary()), pa.array(rows["signature"], pa.binary()),
             pa.array(rows["bands"], pa.list_(pa.int64()))],
            names=["doc_id", "text_key", "n_shingles", "set_key", "signature", "bands"])


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whether each set may be linked with the first set of its bucket."""
    for batch in batches:
        if batch.num_rows:
            likeness = _similarity(_signatures(batch.column("signature")), _signatures(batch.column("hub_signature")))
            likely = may_link(likeness, np.asarray(batch.column("n_shingles")), np.asarray(batch.column("hub_shingles")))
            yield pa.RecordBatch.from_arrays([batch.column("set_key"), batch.column("hub"), pa.array(likely)],
                                             names=["set_key", "hub", "likely"])


def _likely_in_bucket(members: pa.Table) -> pa.Table:
    """A spanning forest of the pairs in a bucket that may be linked.

    Every set looks only for sets that no other has found yet, so a bucket of
    near copies costs little more than one comparison for each.
    """
    keys, bits = members.column("set_key").to_pylist(), _signatures(members.column("signature"))
    sizes = np.asarray(members.column("n_shingles"))
    waiting, links = np.arange(len(keys)), []
    while len(waiting):
        found, waiting = [waiting[0]], waiting[1:]
        while found and len(waiting):
            at = found.pop()
            near = may_link(_similarity(bits[at], bits[waiting]), sizes[at], sizes[waiting])
            links += [(keys[at], keys[other]) for other in waiting[near]]
            found += list(waiting[near])
            waiting = waiting[~near]
    return pa.table({"a": pa.array([x for x, _ in links], pa.binary()), "b": pa.array([x for _, x in links], pa.binary())})


def _links_in_tiles(members: pa.Table) -> pa.Table:
    """A spanning forest of the confirmed links among the sets of one group."""
    keys = members.column("set_key").to_pylist()
    once = sorted({k: i for i, k in enumerate(keys)}.values())
    members = members.take(pa.array(once, pa.int64()))
    keys = members.column("set_key").to_pylist()
    sets = [shingle_set(t) for t in members.column("text").to_pylist()]
    bits = _signatures(members.column("signature"))
    sizes = np.array([len(s) for s in sets])
    tile = np.array(members.column("tile").to_pylist())
    root = list(range(len(keys)))

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    first, second, guess = [], [], []
    across = tile.min() != tile.max()
    for at in range(0, len(keys), 128):
        likeness = estimate_similarity(bits[at:at + 128], bits)
        i, j = np.nonzero(may_link(likeness, sizes[at:at + 128, None], sizes[None]))
        near = likeness[i, j]
        i = i + at
        fits = i < j
        if across:
            fits &= tile[i] != tile[j]
        first.append(i[fits])
        second.append(j[fits])
        guess.append(near[fits])
    first, second = np.concatenate(first), np.concatenate(second)
    links = []
    for k in np.argsort(-np.concatenate(guess), kind="stable"):
        i, j = int(first[k]), int(second[k])
        if top(i) == top(j):
            continue
        both = np.sort(np.concatenate([sets[i], sets[j]]))
        shared = int(np.count_nonzero(both[1:] == both[:-1]))
        if 100 * shared >= round(100 * SIMILARITY) * (len(both) - shared):
            root[max(top(i), top(j))] = min(top(i), top(j))
            links.append((keys[i], keys[j]))
    return pa.table({"a": pa.array([x for x, _ in links], pa.binary()), "b": pa.array([x for _, x in links], pa.binary())})


def _meetings() -> Column:
    """The pairs of tiles in which a row of tile `tile`, one of `tiles`, takes part."""
    return F.transform(F.sequence(F.lit(0), F.col("tiles") - 1),
                       lambda other: F.struct(F.least("tile", other).alias("i"), F.greatest("tile", other).alias("j")))


def distinct_sets(prints: DataFrame) -> DataFrame:
    """One row per shingle set, with its first document and the number of documents that have it."""
    return prints.where("set_key is not null").groupBy("set_key").agg(
        F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_key")).alias("at"), F.count("*").alias("copies"),
        *[F.first(c).alias(c) for c in ("n_shingles", "signature", "bands")])


def likely_clusters(sets: DataFrame) -> DataFrame:
    """Clusters (`node`, `component`) of sets that share a band and, by their signatures, may be linked.

    Every set is first judged against the first set of its bucket. Only buckets
    of three or more in which one fails are then searched for other pairs.
    """
    banded = sets.select("set_key", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("set_key").alias("hub"), F.count("*").alias("n_rows")).where("n_rows > 1")
    met = materialize(join_groups(banded, shared.withColumn("members", F.col("n_rows")), "band"), "buckets")

    signed = sets.select("set_key", "n_shingles", "signature")
    pairs = met.where("set_key > hub").select("set_key", "hub").distinct()
    hubs = pairs.groupBy("hub").agg(F.count("*").alias("n_rows")).join(signed.select(
        F.col("set_key").alias("hub"), F.col("n_shingles").alias("hub_shingles"), F.col("signature").alias("hub_signature")), "hub")
    judged = materialize(join_groups(pairs.join(signed, "set_key"), hubs, "hub").mapInArrow(
        _judge, "set_key binary, hub binary, likely boolean"), "judged")

    failed = met.where("members > 2").join(judged.where("not likely"), ["set_key", "hub"])
    searched = failed.groupBy("band").agg(F.first("members").alias("n_rows")).withColumn(
        "tiles", F.ceil(F.col("n_rows") / BUCKET_TILE).cast("int"))
    dealt = join_groups(met.select("set_key", "band"), searched, "band").join(signed, "set_key").withColumn(
        "tile", F.pmod(F.xxhash64("set_key"), F.col("tiles")).cast("int"))
    others = dealt.select("band", "set_key", "n_shingles", "signature", F.explode(_meetings()).alias("pair")).groupBy(
        "band", "pair").applyInArrow(_likely_in_bucket, "a binary, b binary")
    return connected_components(judged.where("likely").select(F.col("set_key").alias("a"), F.col("hub").alias("b")).unionByName(others))


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Near-duplicate group of every document, one row per input row.

    Documents are linked when their sets of distinct five-word shingles have a
    Jaccard similarity of at least 0.75; groups are closed under links. Returns
    `doc_id`, `text_key` (xxhash64 of the text), `n_shingles`, `component_id`
    (smallest doc_id of the group), `component_key` (text_key of the group's
    first row by doc_id, NULL last, then text_key) and `kept` (doc_id =
    component_id).

    NULL and wordless texts have no shingles and form groups of their own. A
    text of fewer than five words is one shingle. Repeated rows are linked like
    any copies. A NULL doc_id gives kept = false unless its whole group has no
    id, which leaves component_id NULL. Other columns are ignored.
    """
    keyed = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    prints = materialize(keyed.select("doc_id", "text_key", "text").mapInArrow(_fingerprints, _PRINTS), "prints")
    sets = materialize(distinct_sets(prints), "sets")
    clusters = materialize(likely_clusters(sets), "clusters")

    cut = clusters.groupBy("component").agg(F.count("*").alias("n_rows")).withColumn("tiles", F.ceil(F.col("n_rows") / TILE).cast("int"))
    placed = join_groups(clusters, cut, "component").join(sets, F.col("node") == F.col("set_key")).select(
        "component", "tiles", "set_key", "signature", F.col("at.doc_id").alias("at_id"), F.col("at.text_key").alias("at_key"),
        F.pmod(F.xxhash64("set_key"), F.col("tiles")).cast("int").alias("tile"))
    texts = keyed.join(placed, F.col("text_key").eqNullSafe(F.col("at_key")) & F.col("doc_id").eqNullSafe(F.col("at_id")))
    grouped = texts.select("component", "set_key", "signature", "text", "tile", F.explode(_meetings()).alias("pair"))
    links = grouped.groupBy("component", "pair").applyInArrow(_links_in_tiles, "a binary, b binary")

    linked = sets.select("set_key", "at", "copies").join(
        connected_components(links), F.col("set_key") == F.col("node"), "left").withColumn("group", F.coalesce("component", "set_key"))
    smallest = linked.groupBy("group").agg(F.min("at").alias("first"), F.count("*").alias("n_rows"))
    labelled = join_groups(linked, smallest, "group").select(
        "set_key", F.col("first.doc_id").alias("component_id"), F.col("first.text_key").alias("component_key"), F.col("copies").alias("n_rows"))
    rows = prints.select("doc_id", "text_key", "n_shingles", "set_key")
    alone = rows.where("set_key is null").withColumn("component_id", F.col("doc_id")).withColumn("component_key", F.col("text_key"))
    return join_groups(rows, labelled, "set_key").unionByName(alone).drop("set_key").withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
