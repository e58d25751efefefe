"""Near-duplicate documents by weighted MinHash signatures made with darts (DartMinHash).

Each document is the multiset of its runs of five words.  Every occurrence of
a run is a region of weight one at which hashed darts are thrown; a dart has a
rank and a coordinate, and both follow from the region alone.  Of the darts
that hit a document, the earliest per coordinate makes the signature, so two
documents agree in a coordinate with a probability equal to their weighted
Jaccard similarity, and throwing costs little more than reading the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewright.llm.components import connected_components
from candlewright.llm.tables import keep, read, split_by_id, text_rows
from candlewright.llm.words import expand, mix, shingles, slices, split_words

SHINGLE_WORDS = 5
SIMILARITY = 0.8
COORDINATES = 128
BAND_ROWS = 6
"""21 bands of 6 coordinates: a pair at similarity 0.8 shares a band with probability 0.998."""
MARGIN = 0.13
"""Beyond this distance from the threshold (over 3.5 standard errors) a signature's estimate decides alone."""
SLOTS = 1 << 20
"""Size of the table that counts how common runs of words are."""
BLOCK_BYTES = 1 << 18
"""Documents compared at once between two classes, as hashes of eight bytes for each run of words."""
LANE_BLOCKS = 16


def dart_signatures(keys: np.ndarray, weights: np.ndarray, owner: np.ndarray, n: int, k: int = COORDINATES) -> np.ndarray:
    """n x k signatures of n weighted sets; 0 throughout for a set without elements.

    ``keys`` are hashed elements, each once per set, ``weights`` their positive
    weights and ``owner`` the set of each.
    """
    whole = np.ceil(weights).astype(np.int64)
    layer = np.arange(whole.sum()) - np.repeat(np.cumsum(whole) - whole, whole)
    region = mix(np.repeat(keys, whole) + layer.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    height = np.minimum(np.repeat(weights, whole) - layer, 1.0)
    owner = np.repeat(owner, whole)
    total = np.bincount(owner, height, n)
    out = np.zeros((n, k), np.uint64)
    reach = np.divide(np.log(k) + 2, total, out=np.zeros(n), where=total > 0)
    while (todo := reach > 0).any():
        at = np.flatnonzero(todo[owner])
        found = _throw(region[at], height[at], owner[at], reach, k)
        rank, place, dart = (np.concatenate(x) for x in zip(*found))
        first = np.full(n * k, np.inf)
        np.minimum.at(first, place, rank)
        hit = rank == first[place]
        out.reshape(-1)[place[hit]] = dart[hit]
        short = np.isinf(first).reshape(n, k).any(axis=1) & todo
        reach = np.where(short, reach * 2, 0)  # a coordinate without a dart: throw further
    return out


def _throw(region: np.ndarray, height: np.ndarray, owner: np.ndarray, reach: np.ndarray, k: int) -> list[tuple]:
    """All darts up to each set's reach as (rank, set * k + coordinate, dart): one per region at a time, in rank order."""
    rank, found = np.zeros(len(region)), []
    while len(region):
        region = mix(region + np.uint64(0xD1B54A32D192ED03))
        rank = rank - np.log(((region >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / k
        near = rank < reach[owner]
        region, height, owner, rank = region[near], height[near], owner[near], rank[near]
        dart = mix(region ^ np.uint64(0xA0761D6478BD642F))
        hit = (dart >> np.uint64(40)) * 2.0**-24 < height
        place = owner[hit] * k + (dart[hit] % np.uint64(k)).astype(np.int64)
        found.append((rank[hit], place, dart[hit]))
    return found


def weighted_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of five words of each text, how often each occurs, and the text of each."""
    keys, owner = shingles(split_words(texts), SHINGLE_WORDS)
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    new = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])][: len(keys)])
    return keys[new], np.diff(np.r_[new, len(keys)]).astype(float), owner[new]


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        keys, counts, owner = weighted_shingles(batch.column("text"))
        drawn = dart_signatures(keys, counts, owner, batch.num_rows)
        rows = np.ascontiguousarray((drawn >> np.uint64(32)).astype(np.uint16)).view("S%d" % (2 * COORDINATES))
        words = np.bincount(owner, counts, batch.num_rows) > 0
        raw = [(r.ljust(2 * COORDINATES, b"\0") if w else None) for r, w in zip(rows[:, 0].tolist(), words)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(raw, pa.binary())], ["doc_id", "signature"])


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = _coordinates(batch.column("signature"))
        for band in range(COORDINATES // BAND_ROWS):
            bucket = np.full(len(rows), band, np.uint64)
            for c in range(band * BAND_ROWS, (band + 1) * BAND_ROWS):
                bucket = mix(bucket ^ rows[:, c].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(len(rows), band, np.int32)), pa.array(bucket.view(np.int64))],
                ["doc_id", "band", "bucket"],
            )


def _coordinates(signatures: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint16).reshape(-1, COORDINATES)


def _estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        same = (_coordinates(batch.column("sa")) == _coordinates(batch.column("sb"))).mean(axis=1)
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(same)], ["a", "b", "similarity"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact weighted Jaccard similarity of the texts ``ta`` and ``tb``."""
    for batch in slices(slices(batches, "ta"), "tb"):
        n, both = batch.num_rows, [weighted_shingles(batch.column(c)) for c in ("ta", "tb")]
        keys, counts, owner = (np.concatenate(x) for x in zip(*both))
        order = np.lexsort((keys, owner))
        keys, counts, owner = keys[order], counts[order], owner[order]
        twin = np.flatnonzero((keys[1:] == keys[:-1]) & (owner[1:] == owner[:-1]))
        shared = np.bincount(owner[twin], np.minimum(counts[twin], counts[twin + 1]), n)
        union = np.bincount(owner, counts, n) - shared
        yield pa.RecordBatch.from_arrays(
            [batch.column("a"), batch.column("b"), pa.array(shared / np.maximum(union, 1))], ["a", "b", "similarity"]
        )


def _elements(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every occurrence of a run of five words as an element of its own, and the text of each: so overlaps are those of plain sets."""
    keys, counts, owner = weighted_shingles(texts)
    counts = counts.astype(np.int64)
    layer = expand(np.zeros(len(keys), np.int64), counts).astype(np.uint64)
    return mix(np.repeat(keys, counts) + layer * np.uint64(0x9E3779B97F4A7C15)), np.repeat(owner, counts)


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(SLOTS, np.int64)
    for batch in slices(batches):
        total += np.bincount((_elements(batch.column("text"))[0] % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
    at = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["slot", "n"])


def _prefixes(common) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The rarest elements of each text: as many as must hold one in common with any similar text that is no shorter or no longer."""

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys, owner = _elements(batch.column("text"))
            order = np.lexsort((keys, common.value[(keys % np.uint64(SLOTS)).astype(np.int64)], owner))
            keys, owner = keys[order], owner[order]
            size = np.bincount(owner, minlength=batch.num_rows)
            place = expand(np.zeros(batch.num_rows, np.int64), size)
            first = np.flatnonzero(place <= size[owner] * (1 - SIMILARITY) + 1e-6)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owner[first])), pa.array(keys[first].view(np.int64)), pa.array(size[owner[first]]), pa.array(place[first])],
                ["doc_id", "key", "size", "place"],
            )

    return prefixes


def _element_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        keys, owner = _elements(batch.column("text"))
        ends = np.searchsorted(owner, np.arange(batch.num_rows + 1)) * 8
        raw = np.ascontiguousarray(keys).tobytes()
        packed = pa.array([raw[a:b] for a, b in zip(ends, ends[1:])], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), packed], ["doc_id", "elements"])


def _closest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each guest the most similar host of its row, if it is similar enough."""
    for row in (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows)):
        sizes = np.array([len(x["elements"]) // 8 for x in row["hosts"]])
        held = np.frombuffer(b"".join(x["elements"] for x in row["hosts"]), np.uint64)
        order = np.argsort(held)
        held, owner = held[order], np.repeat(np.arange(len(sizes)), sizes)[order]
        found = []
        for guest in row["guests"]:
            keys = np.frombuffer(guest["elements"], np.uint64)
            low = np.searchsorted(held, keys, "left")
            shared = np.bincount(owner[expand(low, np.searchsorted(held, keys, "right") - low)], minlength=len(sizes))
            similarity = shared / np.maximum(sizes + len(keys) - shared, 1)
            if similarity.max() >= SIMILARITY:
                found.append((guest["doc_id"], row["hosts"][similarity.argmax()]["doc_id"]))
        a, b = zip(*found) if found else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def similar_class_pairs(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Every pair of classes that may hold a pair of similar documents: ca < cb.

    Two sets with a large enough overlap share one of their first elements in any
    common order; with rare elements first, few others do.  Rarity is counted in a
    table of fixed size, which affects the number of candidates only.  The
    documents of a class that share an element stand as one row, so a large class
    and the documents around it make few pairs.
    """
    counts = docs.mapInArrow(_slot_counts, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    common = np.zeros(SLOTS, np.int64)
    common[counts.column("slot").to_numpy()] = counts.column("n").to_numpy()
    common = docs.sparkSession.sparkContext.broadcast(common)
    rows = docs.mapInArrow(_prefixes(common), "doc_id long, key long, size long, place long").join(classes, "doc_id")
    # What a document has left behind the shared element must hold the overlap, a share of both sizes.
    share = SIMILARITY / (1 + SIMILARITY)
    parts = rows.groupBy("key", "class_id").agg(F.max(F.col("size") * (1 - share) - F.col("place")).alias("spare"), (F.min("size") * share).alias("need"))
    parts = keep(parts, "prefixes")
    a, b = (parts.select("key", *(F.col(c).alias(f"{c}_{side}") for c in ("class_id", "spare", "need"))) for side in "ab")
    met = a.join(b, "key").where("class_id_a < class_id_b and spare_a >= need_b - 1e-6 and spare_b >= need_a - 1e-6")
    return met.select(F.col("class_id_a").alias("ca"), F.col("class_id_b").alias("cb")).distinct()


def links_between_classes(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Links a-b between documents of different classes: at least one for every two classes that hold similar documents.

    Of two classes the larger one is the host and the documents of the other are
    its guests.  Hosts and guests are compared in blocks, exactly and within a task, so
    no pairs of documents are written or shuffled.
    """
    elements = keep(docs.mapInArrow(_element_rows, "doc_id long, elements binary").join(classes, "doc_id"), "elements")
    weights = elements.groupBy("class_id").agg(F.sum(F.length("elements")).alias("bytes"))
    pairs = similar_class_pairs(docs, classes)
    for side in "ab":
        pairs = pairs.join(weights.select(F.col("class_id").alias(f"c{side}"), F.struct("bytes", "class_id").alias(f"w{side}")), f"c{side}")
    pairs = keep(pairs.select(F.greatest("wa", "wb").alias("host"), F.least("wa", "wb")["class_id"].alias("class_id")), "class-pairs")
    lanes = F.ceil(F.col("host.bytes") / (LANE_BLOCKS * BLOCK_BYTES))  # a large host is spread over tasks, its guests meet every lane
    guests = pairs.select("class_id", F.col("host.class_id").alias("host"), lanes.alias("lanes")).join(elements, "class_id")
    document = F.struct("doc_id", "elements")
    full = guests.groupBy("host").agg(F.ceil(F.sum(F.length("elements")) / BLOCK_BYTES).alias("blocks"))
    guests = guests.join(full, "host").withColumn("guest_block", F.pmod(F.xxhash64("doc_id"), "blocks"))
    guests = guests.groupBy("host", "lanes", "guest_block").agg(F.collect_list(document).alias("guests"))
    guests = guests.withColumn("lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)))
    hosts = elements.join(pairs.select("host.*").distinct(), "class_id").select(F.col("class_id").alias("host"), "bytes", "doc_id", "elements")
    hosts = hosts.withColumn("host_block", F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("bytes") / BLOCK_BYTES)))
    hosts = hosts.groupBy("host", "bytes", "host_block").agg(F.collect_list(document).alias("hosts"))
    hosts = hosts.withColumn("lane", F.pmod("host_block", F.ceil(F.col("bytes") / (LANE_BLOCKS * BLOCK_BYTES))))
    return hosts.join(guests, ["host", "lane"]).select("hosts", "guests").mapInArrow(_closest, "a long, b long")


def _merge(classes: DataFrame, links: DataFrame) -> DataFrame:
    """The classes (doc_id, class_id) after links a-b between documents."""
    if links.isEmpty():
        return classes
    for c in ("a", "b"):
        links = links.join(classes.select(F.col("doc_id").alias(c), F.col("class_id").alias(f"c{c}")), c)
    merged = connected_components(links.select(F.col("ca").alias("a"), F.col("cb").alias("b")))
    merged = merged.select(F.col("node").alias("class_id"), F.col("component").alias("joined"))
    return keep(classes.join(merged, "class_id", "left").select("doc_id", F.coalesce("joined", "class_id").alias("class_id")), "classes")


def _apart(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs a-b whose documents are in different classes."""
    for c in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("doc_id").alias(c), F.col("class_id").alias(f"c{c}")), c)
    return pairs.where("ca <> cb").drop("ca", "cb")


def _link(offers: DataFrame, classes: DataFrame, distinct: DataFrame, docs: DataFrame, known: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The classes after ``known`` links and those of the offered pairs a-b that are similar enough, and these pairs.

    Signatures decide where they can, texts where they can't.
    """
    side = lambda c: distinct.select(F.col("doc_id").alias(c), F.col("signature").alias(f"s{c}"))
    judged = offers.join(side("a"), "a").join(side("b"), "b").select("a", "b", "sa", "sb")
    judged = keep(judged.mapInArrow(_estimate, "a long, b long, similarity double").where(F.col("similarity") >= SIMILARITY - MARGIN), "offers")
    sure = judged.where(F.col("similarity") >= SIMILARITY + MARGIN).select("a", "b")
    unsure = judged.where(F.col("similarity") < SIMILARITY + MARGIN).select("a", "b")
    named = unsure.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = split_by_id(docs, named)[0]
    for c in ("a", "b"):
        unsure = unsure.join(texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"t{c}")), c)
    checked = unsure.select("a", "b", "ta", "tb").mapInArrow(_compare, "a long, b long, similarity double")
    links = keep(sure.unionByName(checked.where(F.col("similarity") >= SIMILARITY).select("a", "b")), "checked")
    return _merge(classes, links.unionByName(known) if known else links), links


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per doc_id: its class, the smallest doc_id it is linked to directly or through others.

    Documents link when the weighted Jaccard similarity of their five-word runs
    is 0.8 or more.  Documents with equal signatures, which copies have, count as
    one from the start.  Each bucket of a band offers links to one member, a
    different one in each band, and then to the member that gained most links, so
    a group of n near copies costs n links per band, not all its pairs.  Documents
    of buckets that still hold several classes are looked up by their rarest runs,
    which leaves out no similar pair, and compared in blocks.  Links that the signatures can't decide are
    checked on the texts.

    A text of fewer than five words is one run; a text without words (null and
    empty ones) is alone in its class.  Rows that repeat a doc_id count as one
    document; rows without doc_id are left out.  Result: doc_id, class_id, kept
    (true for the one document of each class that stays).
    """
    docs = text_rows(docs).where("doc_id is not null")
    signed = keep(docs.mapInArrow(_sign, "doc_id long, signature binary"), "signatures")
    distinct = keep(signed.where("signature is not null").groupBy("signature").agg(F.min("doc_id").alias("doc_id")), "distinct")
    copies = signed.join(distinct.withColumnRenamed("doc_id", "first"), "signature").where("doc_id <> first")
    copies = copies.select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    classes = signed.select("doc_id", F.col("doc_id").alias("class_id")).distinct()

    bands = distinct.select("doc_id", "signature").mapInArrow(_bands, "doc_id long, band int, bucket long")
    # Exclusive or with a number drawn per band reorders the ids, so that each band picks its own member.
    turn = F.xxhash64("band").bitwiseAND(F.lit((1 << 62) - 1))
    hubs = (
        bands.groupBy("band", "bucket")
        .agg(F.min(F.col("doc_id").bitwiseXOR(turn)).alias("hub"), F.count("*").alias("n"))
        .where("n > 1")
        .select("band", "bucket", F.col("hub").bitwiseXOR(turn).alias("hub"))
    )
    pairs = lambda hubs, members: members.join(hubs, ["band", "bucket"]).where("doc_id <> hub").select(
        F.greatest("doc_id", "hub").alias("a"), F.least("doc_id", "hub").alias("b")
    ).distinct()
    classes, links = _link(pairs(hubs, bands), classes, distinct, docs, copies)

    def unsettled() -> DataFrame:
        """Members of the buckets that hold several classes."""
        members = bands.join(classes, "doc_id")
        mixed = members.groupBy("band", "bucket").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low <> high")
        return members.join(mixed.select("band", "bucket"), ["band", "bucket"]).select("band", "bucket", "doc_id")

    members = keep(unsettled(), "members")
    gained = links.select(F.explode(F.array("a", "b")).alias("doc_id")).groupBy("doc_id").agg(F.count("*").alias("gained"))
    hubs = members.join(gained, "doc_id").groupBy("band", "bucket").agg(F.max(F.struct("gained", "doc_id"))["doc_id"].alias("hub"))
    classes, _ = _link(_apart(pairs(hubs, members), classes), classes, distinct, docs)

    left = keep(unsettled().select("doc_id").distinct(), "left")
    texts = split_by_id(docs, left)[0].join(left, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    classes = _merge(classes, keep(links_between_classes(texts, classes), "late-links"))
    return classes.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one left of each class of near duplicates, in their own columns.

    Of rows that repeat a doc_id one stays.  Rows without doc_id all stay.
    """
    classes = keep(near_duplicate_classes(docs), "classes")
    repeated = docs.groupBy(docs["doc_id"].cast("long").alias("doc_id")).count().where("count > 1 and doc_id is not null").select("doc_id")
    touched, rest = split_by_id(docs, classes.where("not kept").select("doc_id").unionByName(repeated))
    kept = classes.where("kept").select(F.col("doc_id").alias("_kept_id"))
    stay = touched.join(kept, touched["doc_id"] == F.col("_kept_id"), "left_semi").dropDuplicates(["doc_id"])
    return rest.unionByName(stay).unionByName(touched.where(touched["doc_id"].isNull()))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near duplicates of every document of the table ``documents``."""
    return near_duplicate_classes(read(spark, tables_dir, "documents"))
