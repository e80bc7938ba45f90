"""Document fingerprints from anchors that depend only on the words around them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.steps import stored

WORD_GAP = "[\\x20\\x09-\\x0D]+"
WINDOW = 5  # words in an anchor
NO_ID = -(1 << 63)  # stands for a null document id, last in descending order


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def anchors(text: Column) -> Column:
    """The closed syncmers of a text: an array of (at, hash) in text order.

    Of every five words in a row, the four word pairs inside are hashed; the five
    are an anchor if the smallest hash is that of the first or the last pair. As
    nothing else decides, the same five words are an anchor in any text, and the
    places ``at`` (in words) match up passages of two texts. A text without an
    anchor, such as one of a few words, has all of it as its only one, at 0.
    """
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")

    def choose(pair: Column) -> Column:
        places = F.when(F.size(pair) >= WINDOW, F.sequence(F.lit(0), F.size(pair) - WINDOW)).otherwise(
            F.array().cast("array<int>")
        )
        chosen = F.filter(
            places, lambda i: F.least(pair[i], pair[i + 3]) <= F.least(pair[i + 1], pair[i + 2])
        )
        return F.transform(
            chosen, lambda i: F.struct(i.alias("at"), F.hash(pair[i], pair[i + 2], pair[i + 3]).alias("hash"))
        )

    def pairs(hashes: Column) -> Column:
        return F.transform(hashes, lambda x, i: F.xxhash64(x, F.get(hashes, i + 1)))

    found = _with(_with(F.transform(words, lambda x: F.xxhash64(x)), pairs), choose)
    whole = F.array(F.struct(F.lit(0).alias("at"), F.hash(F.array_join(words, " ")).alias("hash")))
    return _with(found, lambda x: F.when(F.size(x) > 0, x).otherwise(whole))


def fingerprint(places: Column, hashes: Column) -> Column:
    """All anchors of a text as ``at:hash``, space-joined in text order."""
    written = F.zip_with(places, hashes, lambda at, x: F.concat(at.cast("string"), F.lit(":"), x.cast("string")))
    return F.array_join(written, " ")


def likeness(a: Column, b: Column) -> Column:
    """Share of common anchors among the different ones of two texts, 0 to 1."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def following(keys: DataFrame) -> DataFrame:
    """Pair every row of ``keys`` (id, hash; no repeats) with the next by descending
    id, the last with the first. Rows are sorted in ranges; only the first row of
    each range is compared across them."""
    ranged = keys.repartitionByRange(F.desc("id"), F.desc("hash"))
    ranged = stored(ranged.withColumn("part", F.spark_partition_id()), "ranges")
    key = F.struct("id", "hash")
    parts = ranged.groupBy("part").agg(F.max(key).alias("first"))
    in_turn = Window.orderBy("part")
    parts = parts.select(
        F.col("part").alias("of"),
        F.coalesce(F.lead("first").over(in_turn), F.first("first").over(in_turn)).alias("across"),
    )
    within = F.lead(key).over(Window.partitionBy("part").orderBy(F.desc("id"), F.desc("hash")))
    rows = ranged.withColumn("within", within)
    return rows.join(parts, rows["part"] == parts["of"]).select(
        "id", "hash", "n_chars", F.coalesce("within", "across").alias("next")
    )


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text of ``docs`` (doc_id, text) and a half-rewritten copy.

    In the copy the last half of the characters, rounded down, gives way to as many
    from the start of the next document by descending doc_id, or all it has; the
    last takes from the first. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next, the likeness of the text to the
    copy and to the next document. A fingerprint has every anchor with its place.

    A null text is an empty one. Equal rows share their next document, which is the
    next different row; rows of one id with different texts follow each other; a null
    id comes last; a document alone is its own next; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    known_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    rows = docs.select(known_id.alias("id"), F.xxhash64("text").alias("hash"), text.alias("text"))
    keys = rows.select("id", "hash", F.length("text").alias("n_chars")).distinct()
    pairs = following(keys).select(
        F.col("id").alias("to_id"),
        F.col("hash").alias("to_hash"),
        F.floor(F.col("n_chars") / 2).cast("int").alias("half"),
        F.col("next.id").alias("next_id"),
        F.col("next.hash").alias("next_hash"),
    )
    # dealt out once for both uses below, without the anchors, which take about as much room as the text
    rows = rows.repartition("id", "hash")
    given = (
        rows.dropDuplicates(["id", "hash"])
        .join(pairs, (F.col("id") == F.col("next_id")) & (F.col("hash") == F.col("next_hash")))
        .select("to_id", "to_hash", "half", F.left("text", F.col("half")).alias("start"), anchors(F.col("text"))["hash"].alias("next_hashes"))
    )
    edited = F.concat(F.left("text", F.length("text") - F.col("half")), "start")
    joined = rows.join(given, (F.col("id") == F.col("to_id")) & (F.col("hash") == F.col("to_hash")))
    return (
        joined.select("id", F.length("text").alias("n_chars"), "text", "next_hashes", edited.alias("edited"))
        .withColumns({"anchors": anchors(F.col("text")), "edited_anchors": anchors(F.col("edited"))})
        .select(
            F.nullif("id", F.lit(NO_ID)).alias("doc_id"),
            F.col("n_chars").cast("long").alias("n_chars"),
            F.sha2("edited", 256).alias("edited_sha256"),
            fingerprint(F.col("anchors.at"), F.col("anchors.hash")).alias("fingerprint"),
            fingerprint(F.col("edited_anchors.at"), F.col("edited_anchors.hash")).alias("edited_fingerprint"),
            likeness(F.col("anchors.hash"), F.col("edited_anchors.hash")).alias("near_edited"),
            likeness(F.col("anchors.hash"), F.col("next_hashes")).alias("near_next"),
        )
    )
