"""Near-duplicate documents by a multi-index Hamming join over MinHash signatures.

A document's signature holds the low 16 bits of many MinHash values; two
signatures differ in about as many places, in proportion, as their shingle
sets are dissimilar. The first part of the signature is the index. It is split
into chunks so few that, by the pigeonhole principle, two signatures within
the distance threshold have a chunk with at most one difference; leaving out
each place of a chunk in turn gives keys of which such a pair shares one.
Every pair that is under the threshold in the index as well therefore meets in
a bucket.

Links are confirmed on the full shingle sets. Equal sets are one node from the
start. In a bucket each node is first tested against its nearest neighbour
only. For that, a large bucket is dealt out to tiles, in another way for each
key, so that a group of copies soon hangs together although no tile sees all
of it. Only buckets that then still hold several components are gone through
again, for all pairs under the threshold between these. So no link that matters
is lost, and a group of copies costs in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.llm.common import Stages, arrow_schema, map_texts, ship_package, slices, text_or_empty
from wayfare.llm.components import connected_components
from wayfare.llm.shingles import minima, mix, shingle_set

#: Places of a signature, and those of its first part that the index covers.
PLACES, INDEXED = 288, 64

#: The lowest similarity for which chunks are long enough to tell texts apart.
LEAST_PERCENT = 80

#: Nodes of a bucket that one tile holds on either side.
TILE = 1500

#: Bits of the filter that says which sets take part in a pair. More sets only let more pass it.
FILTER_BITS = 1 << 26
BITMAP_BITS = 8 * 4096

_FACTORS = np.random.RandomState(11).randint(0, 1 << 31, PLACES).astype(np.uint32) * np.uint32(2) + np.uint32(1)


def most_differences(places: int, percent: int, deviations: int = 4) -> int:
    """Differences that sets of this similarity rarely exceed: some standard deviations above the mean."""
    apart = 1 - percent / 100
    return ceil(places * apart + deviations * sqrt(places * apart * (1 - apart)))


def chunk_count(percent: int) -> int:
    """So many chunks that one of them has at most one of the indexed differences."""
    return most_differences(INDEXED, percent) // 2 + 1


def _signed(value: np.ndarray) -> np.ndarray:
    return value.view(np.int64)


def _identity(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that stand for a whole set."""
    both = np.array([shingles.sum(dtype=np.uint64), mix(shingles ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64)])
    return tuple(_signed(both).tolist())


def _describe(texts: list[str]) -> list[list]:
    sets = list(map(shingle_set, texts))
    first, second = zip(*map(_identity, sets))
    signatures = [minima(s, _FACTORS).astype("<u2").tobytes() for s in sets]
    return [list(map(len, sets)), first, second, signatures]


def index_keys(signatures: np.ndarray, chunks: int) -> np.ndarray:
    """Keys of each signature (row): every chunk with each of its places left out in turn."""
    places = signatures[:, :INDEXED].astype(np.uint64)
    keys = []
    for chunk in np.array_split(np.arange(INDEXED), chunks):
        for left_out in chunk:
            key = np.full(len(places), left_out, np.uint64)
            for place in chunk[chunk != left_out]:
                key = mix(key * np.uint64(0x9E3779B97F4A7C15) + places[:, place])
            keys.append(key)
    return np.stack(keys, axis=1)


def _signatures_of(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(-1, PLACES)


def _keys_of(nodes: DataFrame, chunks: int) -> DataFrame:
    """Every index key (key, node) of every node."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                keys = index_keys(_signatures_of(part.column(1)), chunks)
                owners = np.repeat(part.column(0).to_numpy(), keys.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(_signed(keys.ravel())), pa.array(owners)], ["key", "node"])

    return nodes.select("node", "signature").mapInArrow(emit, "key long, node long")


def _near_in_tile(
    nodes: np.ndarray, labels: np.ndarray, blocks: np.ndarray, signatures: np.ndarray, keys: np.ndarray,
    key: np.uint64, most: int, nearest_only: bool,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of one tile whose signatures differ in at most ``most`` places.

    A pair may share several buckets; only that of its first common key gives it.
    """
    if len(nodes) < 2 or (labels == labels[0]).all():
        return
    two_blocks = (blocks != blocks[0]).any()
    step = max(1, 40_000_000 // (len(nodes) * PLACES))
    for start in range(0, len(nodes), step):
        part = slice(start, start + step)
        differences = (signatures[part, None] != signatures[None]).sum(axis=2, dtype=np.int16)
        near = (differences <= most) & (labels[part, None] != labels[None])
        if two_blocks:
            near &= blocks[part, None] != blocks[None]
        if not nearest_only:
            near &= nodes[part, None] < nodes[None]
        i, j = np.nonzero(near)
        common = keys[part][i] == keys[j]
        here = keys[part][i, common.argmax(axis=1)] == key
        i, j = i[here], j[here]
        if nearest_only:
            order = np.lexsort((differences[i, j], i))
            best = order[np.unique(i[order], return_index=True)[1]]
            i, j = i[best], j[best]
        left, right = nodes[part][i], nodes[j]
        yield np.minimum(left, right), np.maximum(left, right)


def _near_pairs(members: DataFrame, nodes: DataFrame, labels: DataFrame | None, percent: int) -> DataFrame:
    """Distinct pairs (a, b) that share a bucket and lie under the signature distance.

    Without ``labels`` only each node's nearest neighbour per tile; with them
    all pairs whose labels differ.
    """
    nearest_only = labels is None
    # Full sets decide later. One neighbour a node costs little, so the first search goes further afield.
    most, chunks = most_differences(PLACES, percent, 6 if nearest_only else 4), chunk_count(percent)
    if nearest_only:
        rows = members.withColumn("label", F.col("node"))
    else:
        rows = members.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
        mixed = rows.groupBy("key").agg((F.min("label") < F.max("label")).alias("mixed")).where("mixed").select("key")
        rows = rows.join(mixed, "key", "left_semi")
    rows = rows.join(nodes.select("node", "signature"), "node")
    blocks = F.ceil(F.col("n") / TILE).cast("int")
    # Nearest neighbours are looked for in one tile only, the other pairs in every pair of blocks.
    other = F.col("block") if nearest_only else F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tiled = (
        rows.withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("node", "key"), F.col("blocks")).cast("int"))
        .withColumn("other", other)
        .select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                "node", "label", "block", "signature")
    )

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            tile = np.stack([table.column(name).to_numpy() for name in ("key", "low", "high")])
            ends = np.flatnonzero((tile[:, 1:] != tile[:, :-1]).any(axis=0)) + 1
            yield from found(table, [0, *ends])
            rest = table.slice(ends[-1] if len(ends) else 0)
        if rest is not None:
            yield from found(rest, [0, rest.num_rows])

    def found(table: pa.Table, bounds: list[int]) -> Iterator[pa.RecordBatch]:
        signatures = _signatures_of(table.column("signature").slice(0, bounds[-1]))
        columns = [table.column(name).to_numpy() for name in ("node", "label", "block")]
        columns += [signatures, index_keys(signatures, chunks)]
        key = table.column("key").to_numpy().view(np.uint64)
        both = [pair for start, end in zip(bounds, bounds[1:]) for pair in
                _near_in_tile(*(column[start:end] for column in columns), key[start], most, nearest_only)]
        if both:
            a, b = (np.concatenate(side) for side in zip(*both))
            once = np.unique(np.stack([a, b]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(once[0]), pa.array(once[1])], ["a", "b"])

    tiles = tiled.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
    return tiles.mapInArrow(pairs, "a long, b long").distinct()


def _sets_of(docs: DataFrame, text_column: str, wanted: DataFrame) -> DataFrame:
    """The shingle sets of the wanted nodes (node, first, second), read from the texts again.

    A bitmap of fixed size lets few other sets pass, so that little is
    shuffled; the join after it is exact.
    """
    place = F.pmod("first", F.lit(FILTER_BITS))
    bitmaps = wanted.groupBy(F.floor(place / BITMAP_BITS).cast("int").alias("part")).agg(
        F.bitmap_construct_agg(F.pmod(place, F.lit(BITMAP_BITS))).alias("bits")
    ).collect()
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in bitmaps:
        bits[row["part"] * 4096 : (row["part"] + 1) * 4096] = np.frombuffer(row["bits"], np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bits)
    schema = "first long, second long, shingles array<long>"
    arrow = arrow_schema(schema)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0):
                rows = {}
                for text in part.column(0).to_pylist():
                    shingles = shingle_set(text)
                    first, second = _identity(shingles)
                    at = first % FILTER_BITS
                    if len(shingles) and shared.value[at // 8] >> (at % 8) & 1:
                        rows[first, second] = _signed(shingles)
                if rows:
                    first, second = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, f.type) for c, f in zip((first, second, list(rows.values())), arrow)], schema=arrow
                    )

    found = docs.select(text_or_empty(text_column).alias("text")).mapInArrow(sets, schema)
    return found.join(wanted, ["first", "second"]).groupBy("node").agg(F.first("shingles").alias("shingles"))


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - F.col("common")
    return (
        pairs.join(left, "a").join(right, "b").select("a", "b", common.alias("common"), "of_a", "of_b")
        .where(100 * F.col("common") >= percent * union).select("a", "b")
    )


def group_near_duplicates(
    docs: DataFrame, percent: int = 85, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Groups of documents linked by at least ``percent`` common shingles, one row per row of ``docs``.

    ``component_id`` is the smallest id in the group and ``kept`` marks its
    row. ``percent`` is at least LEAST_PERCENT. A null, empty or blank text has
    no shingles and is linked with nothing. Rows that repeat an id are kept or
    dropped alike.
    """
    if percent < LEAST_PERCENT:
        raise ValueError(f"near-duplicates need a similarity of {LEAST_PERCENT} percent or more")
    stages = Stages(docs.sparkSession, "near-duplicates")
    ship_package(docs.sparkSession)
    described = stages.write(
        map_texts(docs, _describe, "n_shingles long, first long, second long, signature binary", id_column, text_column)
        .withColumnRenamed(id_column, "id").withColumn("record", F.monotonically_increasing_id()),
        "signatures",
    )
    nodes = stages.write(
        described.where("n_shingles > 0").groupBy("first", "second").agg(
            F.min("record").alias("node"), F.min("id").alias("id"), F.first("signature").alias("signature")
        ),
        "nodes",
    )
    keys = _keys_of(nodes, chunk_count(percent))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = stages.write(keys.join(shared, "key"), "buckets")

    def sets_in(pairs: DataFrame, known: DataFrame | None = None) -> DataFrame:
        """The sets of the nodes in some pairs, added to the known ones."""
        wanted = pairs.select(F.col("a").alias("node")).distinct().union(pairs.select("b").distinct()).distinct()
        if known is not None:
            wanted = wanted.join(known, "node", "left_anti")
            if wanted.isEmpty():
                return known
        read = stages.write(_sets_of(docs, text_column, nodes.select("node", "first", "second").join(wanted, "node")), "sets")
        return read if known is None else known.unionByName(read)

    nearest = stages.write(_near_pairs(members, nodes, None, percent), "nearest")
    sets = sets_in(nearest)
    links = stages.write(_confirm(nearest, sets, percent), "first-links")
    labels = connected_components(links, stages)
    rest = stages.write(_near_pairs(members, nodes, labels, percent), "across")
    # A node whose only neighbours were dealt to other tiles is met here for the first time.
    more = stages.write(_confirm(rest, sets_in(rest, sets), percent), "more-links")
    labels = connected_components(links.union(more), stages)

    labelled = nodes.select("node", "first", "second", "id").join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node")
    )
    smallest = labelled.groupBy("label").agg(F.min("id").alias("component_id"))
    groups = labelled.join(smallest, "label").select("first", "second", "label", "component_id")
    rows = described.select("id", "n_shingles", "first", "second", "record").join(groups, ["first", "second"], "left")
    return rows.select(
        F.col("id").alias(id_column), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    ).withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``docs`` with one document of each group; rows that share an id, null included, stay together."""
    kept = group_near_duplicates(docs, percent, id_column, text_column).where("kept").select(F.col(id_column).alias("id"))
    same = F.col(f"given.{id_column}").eqNullSafe(F.col("kept.id"))
    return docs.alias("given").join(kept.alias("kept"), same, "left_semi")
