"""Groups of near-duplicate documents.

1. Every text becomes the set of its word shingles, a MinHash signature of it, and a
   key that equal sets share. Documents with equal sets are one node from here on.
2. Nodes that agree in a band of the signature are candidates. Their signatures are
   compared batch by batch; a pair is given up once it is too unlikely, by its
   posterior similarity, to reach the threshold. What remains joins nodes to families.
3. Within a family all pairs are verified on the full sets, many at once.
4. Linked nodes form the groups.

Buckets and families of any size are dealt out in tiles. Pairs stay inside the tasks,
which return at most an edge for each member of a tile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.steps import perhaps_among, stored
from tillroll.llm.text_arrays import mix, shingles, text_chunks

BANDS, ROWS = 22, 4  # a pair at 0.8 agrees in no band once in 100,000 times
NO_ID = -(1 << 63)  # stands for a null document id in joins
MARKS = 64  # bytes of signature that candidates compare
BATCHES = (16, 32, 64)
MISS = 1e-6  # chance that a batch gives up a pair over the threshold
BUCKET_SLOT, FAMILY_SLOT = 1500, 400
HUBS = 30  # members of a large bucket or family that all others meet first
PAIRS_AT_ONCE = 1 << 18

_FACTORS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_SHIFTS = mix(np.arange(1001, BANDS * ROWS + 1001, dtype=np.uint64)).astype(np.uint32)


def least_matches(threshold: float, miss: float = MISS) -> list[int]:
    """For each batch end, the fewest equal marks at which a pair stays: with a flat
    prior, fewer leave less than ``miss`` for a similarity over ``threshold``. A mark
    is one byte, so different values match once in 256 times."""
    similarity = (np.arange(2000) + 0.5) / 2000
    match = similarity + (1 - similarity) / 256
    found = []
    for n in BATCHES:
        equal = np.arange(n + 1)[:, None]
        weight = equal * np.log(match) + (n - equal) * np.log1p(-match)
        weight = np.exp(weight - weight.max(1, keepdims=True))
        found.append(int(np.argmax(weight[:, similarity >= threshold].sum(1) / weight.sum(1) >= miss)))
    return found


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member that each of ``n`` members reaches over pairs ``a``, ``b``."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, before[a], least)
        np.minimum.at(root, before[b], least)
        root = root[root]
        if (root == before).all() and (root[a] == root[b]).all():
            return root


def _fixed(rows: np.ndarray) -> pa.Array:
    """The rows of a byte matrix as a binary column."""
    rows = np.ascontiguousarray(rows, np.uint8)
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(rows)])


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """The inverse of ``_fixed``."""
    data = b"".join(column.to_pylist())
    return np.frombuffer(data, np.uint8).reshape(len(column), width)


def set_keys(found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """16 bytes that tell one non-empty set of hashes from another."""
    starts = bounds[:-1]
    total = np.add.reduceat(mix(found), starts)
    other = np.bitwise_xor.reduceat(mix(found + np.uint64(99)), starts)
    return np.column_stack([total, other]).view(np.uint8)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """n_shingles, set key (null for a text without words), bands and marks."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch["text"]):
                found, bounds = shingles(data, offsets, width)
                count = np.diff(bounds)
                full = np.flatnonzero(count)
                bounds = np.append(bounds[:-1][full], bounds[-1])
                short = (found >> np.uint64(32)).astype(np.uint32)
                lows = np.empty((BANDS * ROWS, len(full)), np.uint32)
                for k in range(len(lows) if len(full) else 0):
                    np.minimum.reduceat(short * _FACTORS[k] + _SHIFTS[k], bounds[:-1], out=lows[k])
                bands = np.empty((len(full), BANDS), np.uint64)
                for k in range(BANDS):
                    own = np.full(len(full), k, np.uint64)
                    for low in lows[k * ROWS : (k + 1) * ROWS]:
                        own = mix(own * np.uint64(31) + low)
                    bands[:, k] = own
                keys = set_keys(found, bounds) if len(full) else np.empty((0, 16), np.uint8)
                place = np.full(len(count), -1)
                place[full] = np.arange(len(full))
                at = pa.array(place, mask=place < 0)
                ends = np.arange(len(full) + 1, dtype=np.int32) * BANDS
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(row, len(count)),
                        batch["text_hash"].slice(row, len(count)),
                        pa.array(count.astype(np.int64)),
                        _fixed(keys).take(at),
                        pa.ListArray.from_arrays(ends, bands.view(np.int64).ravel()).take(at),
                        _fixed((lows[:MARKS] >> np.uint32(8)).astype(np.uint8).T).take(at),
                    ],
                    names=["doc_id", "text_hash", "n_shingles", "node", "bands", "marks"],
                )

    return _texts(docs).mapInArrow(
        sign, "doc_id long, text_hash long, n_shingles long, node binary, bands array<long>, marks binary"
    )


def dealt_out(members: DataFrame, key: str, slots: DataFrame, everywhere: Column) -> DataFrame:
    """Deal the ``members`` of each key over its ``slots`` (of, slots; one if not listed).
    Those for which ``everywhere`` holds go to all slots of their key, where they meet
    every other member; the rest go to one slot each."""
    own = F.pmod(F.xxhash64("node"), F.col("slots")).cast("int")
    place = F.when(everywhere, F.sequence(F.lit(0), F.col("slots") - 1)).otherwise(F.array(own))
    dealt = (
        members.join(slots, F.col(key) == F.col("of"), "left")
        .fillna(1, "slots")
        .select(*members.columns, F.explode(place).alias("tile"))
    )
    return dealt.repartition(key, "tile").sortWithinPartitions(key, "tile", "node")


def joined_members(members: DataFrame, key: str, slot: int, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Edges (a, b) that join all nodes which ``compare`` links within a key.

    ``compare`` takes dealt-out rows and links those of one tile. Keys with up to ``slot``
    members are a tile each. In larger ones all members first meet a few hubs. Two that
    these already join need not meet; so only the members outside of a key's largest
    part then meet all others, and families of copies grow in proportion.
    """
    slots = members.groupBy(F.col(key).alias("of")).agg(F.ceil(F.count("*") / slot).cast("int").alias("slots"))
    slots = stored(slots.where("slots > 1"), "crowded")
    crowded = stored(members.join(slots, F.col(key) == F.col("of"), "left_semi"), "crowded-members")
    edges = compare(dealt_out(members.join(slots, F.col(key) == F.col("of"), "left_anti"), key, slots, F.lit(False)))
    if slots.isEmpty():
        return edges
    hub = F.pmod(F.xxhash64("node", F.lit(1)), F.col("slots") * slot) < HUBS
    to_hubs = stored(compare(dealt_out(crowded, key, slots, hub)), "edges-to-hubs")
    parts = connected_components(to_hubs).select(F.col("node").alias("of_node"), "root")
    parts = crowded.select(key, "node").join(parts, F.col("node") == F.col("of_node"), "left")
    parts = stored(parts.select(F.col(key).alias("in"), "node", F.coalesce("root", "node").alias("root")), "parts")
    largest = parts.groupBy("in", "root").count().groupBy("in").agg(F.max_by("root", "count").alias("root"))
    outside = stored(parts.join(largest, ["in", "root"], "left_anti").select("in", F.col("node").alias("of_node")), "outside")
    open_keys = slots.join(outside.select("in").distinct(), F.col("of") == F.col("in"), "left_semi")
    again = crowded.join(open_keys, F.col(key) == F.col("of"), "left_semi")
    again = again.join(outside, (F.col(key) == F.col("in")) & (F.col("node") == F.col("of_node")), "left")
    rest = dealt_out(again.drop("in"), key, slots, F.col("of_node").isNotNull())
    return edges.unionByName(to_hubs).unionByName(compare(rest.drop("of_node")))


def _groups(batches: Iterator[pa.RecordBatch], key: str, least_rows: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole tiles with the offsets of the tiles in them."""
    waiting: list[pa.RecordBatch] = []
    rows = 0

    def cut(last: bool) -> Iterator[tuple[pa.Table, np.ndarray]]:
        nonlocal waiting, rows
        table = pa.Table.from_batches(waiting).combine_chunks()
        changed = np.zeros(max(0, table.num_rows - 1), bool)
        for name in (key, "tile"):
            column = table[name].combine_chunks().dictionary_encode() if pa.types.is_binary(table[name].type) else table[name]
            column = column.indices if isinstance(column, pa.DictionaryArray) else column
            changed |= np.diff(column.to_numpy()) != 0
        bounds = np.concatenate(([0], np.flatnonzero(changed) + 1, [table.num_rows]))
        whole = bounds if last else bounds[:-1]
        if len(whole) > 1:
            yield table.slice(0, whole[-1]), whole
        rest = table.slice(whole[-1])
        waiting, rows = rest.to_batches(), 0

    for batch in batches:
        waiting.append(batch)
        rows += batch.num_rows
        if rows >= least_rows:
            yield from cut(False)
    if waiting:
        yield from cut(True)


def _edges(nodes: pa.Array, root: np.ndarray) -> pa.RecordBatch:
    own = np.flatnonzero(root != np.arange(len(root)))
    return pa.RecordBatch.from_arrays([nodes.take(pa.array(own)), nodes.take(pa.array(root[own]))], names=["a", "b"])


def candidate_edges(nodes: DataFrame, threshold: float) -> DataFrame:
    """Edges that join all nodes whose signatures leave them a chance to be linked."""
    least = least_matches(threshold)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in _groups(batches, "band", 20_000):
            n = table.num_rows
            marks = _matrix(table["marks"].combine_chunks(), MARKS)
            after = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(n) - 1  # partners of each row
            ends = np.cumsum(after)
            root = np.arange(n)
            row = 0
            while row < n:
                stop = max(row + 1, int(np.searchsorted(ends, ends[row] - after[row] + PAIRS_AT_ONCE, "right")))
                a = np.repeat(np.arange(row, stop), after[row:stop])
                first = ends[row] - after[row]
                b = a + 1 + np.arange(len(a)) - (ends[a] - after[a] - first)
                start = 0
                for end, enough in zip(BATCHES, least):
                    equal = (marks[a, start:end] == marks[b, start:end]).sum(1) + (equal if start else 0)
                    stay = equal >= enough
                    a, b, equal, start = a[stay], b[stay], equal[stay], end
                root = local_roots(n, np.concatenate([a, np.arange(n)]), np.concatenate([b, root]))
                row = stop
            yield _edges(table["node"].combine_chunks(), root)

    members = nodes.select("node", "marks", F.explode("bands").alias("band"))
    return joined_members(members, "band", BUCKET_SLOT, lambda rows: rows.mapInArrow(compare, "a binary, b binary"))


def linked(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of sets whose intersection is ``percent`` of their union or more."""
    n, size = len(sets), np.array([len(x) for x in sets])
    values, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), size)
    shared = count > 1
    column = np.cumsum(shared) - 1
    keep = shared[place]
    owner, column = owner[keep], column[place[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), np.float32)
    step = max(256, (1 << 22) // n)
    for start in range(0, int(shared.sum()), step):
        a, b = np.searchsorted(column, (start, start + step))
        part = np.zeros((n, min(step, int(shared.sum()) - start)), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        common += part @ part.T
    return np.nonzero(np.triu(100 * common >= percent * (size[:, None] + size - common), 1))


def verified_edges(docs: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Edges that join the nodes of each family that are linked on their full sets.
    ``members`` has node, family, and the id and text hash of one of the node's documents."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch["text"]):
                found, bounds = shingles(data, offsets, width)
                own = batch.slice(row, len(offsets) - 1)
                sets = pa.Array.from_buffers(
                    pa.binary(), own.num_rows, [None, pa.py_buffer((8 * bounds).astype(np.int32)), pa.py_buffer(found)]
                )
                full = np.diff(bounds) > 0
                keys = np.zeros((own.num_rows, 16), np.uint8)
                if full.any():
                    keys[full] = set_keys(found, np.append(bounds[:-1][full], bounds[-1]))
                # different texts may have the same id and hash
                same = pa.array((keys == _matrix(own["node"], 16)).all(1) & full)
                yield pa.RecordBatch.from_arrays([own["family"], own["node"], sets], names=["family", "node", "shingles"]).filter(same)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in _groups(batches, "family", 1000):
            shingle_sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"].combine_chunks()]
            root = np.arange(table.num_rows)
            for start, end in zip(bounds[:-1], bounds[1:]):
                if end - start > 1:
                    a, b = linked(shingle_sets[start:end], percent)
                    root[start:end] = start + local_roots(end - start, a, b)
            yield _edges(table["node"].combine_chunks(), root)

    known = {"doc_id": F.coalesce("doc_id", F.lit(NO_ID))}
    members = members.withColumns(known)
    texts = perhaps_among(_texts(docs).withColumns(known), members, "doc_id", "text_hash").where("perhaps")
    texts = texts.join(members, ["doc_id", "text_hash"])
    texts = texts.dropDuplicates(["doc_id", "text_hash"]).select("family", "node", "text")
    sets = stored(texts.mapInArrow(gather, "family binary, node binary, shingles binary"), "families")
    return joined_members(sets, "family", FAMILY_SLOT, lambda rows: rows.mapInArrow(verify, "a binary, b binary"))


def grouped(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """doc_id, text_hash and n_shingles of every document, and ``first``, the doc_id
    and text_hash of the one that stands for its group: that of the smallest id."""
    signed = stored(signatures(docs, width), "signatures")
    nodes = signed.where("node is not null").groupBy("node").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", "text_hash")).alias("first"),
        F.first("bands").alias("bands"),
        F.first("marks").alias("marks"),
    )
    nodes = stored(nodes, "nodes")
    ids = nodes.select("node", "first.doc_id", "first.text_hash")
    families = connected_components(candidate_edges(nodes, percent / 100))
    families = families.unionByName(families.select(F.col("root").alias("node"), "root").distinct())
    members = ids.join(families, "node").select("node", "doc_id", "text_hash", F.col("root").alias("family"))
    groups = connected_components(verified_edges(docs, stored(members, "members"), width, percent))
    rooted = nodes.select("node", "first").join(groups, "node", "left").select("node", "first", F.coalesce("root", "node").alias("root"))
    least = rooted.groupBy(F.col("root").alias("of")).agg(F.min("first").alias("least"))
    labels = rooted.join(least, F.col("root") == F.col("of")).select(F.col("node").alias("of_node"), "least")
    chosen = lambda name: F.when(F.col("node").isNull(), F.col(name)).otherwise(F.col("least")[name]).alias(name)
    return (
        signed.select("doc_id", "text_hash", "n_shingles", "node")
        .join(labels, F.col("node") == F.col("of_node"), "left")
        .select("doc_id", "text_hash", "n_shingles", F.struct(chosen("doc_id"), chosen("text_hash")).alias("first"))
    )


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The group of every document of ``docs`` (doc_id, text).

    Documents are linked if their sets of ``width``-word shingles share ``percent`` per
    cent of their union. Returns doc_id, n_shingles, component_id (the smallest id
    reachable over links, or its own) and kept, true for the document of that id.

    A text with fewer words is one shingle; a null text or one without words has none
    and is linked with nothing. Repeated rows are each returned with the same group.
    A null id is never the smallest unless a group has no other; it is kept then.
    """
    component = F.col("first.doc_id")
    return grouped(docs, width, percent).select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group, all columns as they are. It is told by
    its id and text, so ids may be null or shared; of rows that share both one stays."""
    own = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    key = F.coalesce("doc_id", F.lit(NO_ID)).alias("_id"), F.col("text_hash").alias("_hash")
    found = stored(grouped(docs, width, percent).select(*key, own.alias("own")), "kept-documents")
    dropped = found.where("not own").select("_id", "_hash")
    repeated = found.where("own").groupBy("_id", "_hash").count().where("count > 1").select("_id", "_hash")
    row_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    rows = docs.select(F.struct("*").alias("doc"), row_id.alias("_id"), F.xxhash64("text").alias("_hash"))
    rows = perhaps_among(rows, dropped.unionByName(repeated), "_id", "_hash")
    # only these texts move; all others stay where they are
    unsure = rows.where("perhaps").join(dropped, ["_id", "_hash"], "left_anti").dropDuplicates(["_id", "_hash"])
    return rows.where("not perhaps").unionByName(unsure).select("doc.*")
