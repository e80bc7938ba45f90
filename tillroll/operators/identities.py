"""People registered under several customer keys."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import work_area

MAX_EDITS = 2  # characters that may differ between two spellings of a name
PARTS = MAX_EDITS + 1  # of so many parts of a name, one survives the edits


def plain_name(names: Column | str) -> Column:
    """Names in lower case, without accents and needless spaces; NULL becomes empty.

    Spark has no function that decomposes letters. The function is made here, so that
    it travels to the executors with the query and needs no package there.
    """

    def plain(name: str | None) -> str:
        letters = unicodedata.normalize("NFD", (name or "").lower())
        kept = "".join(c for c in letters if not unicodedata.category(c).startswith("M"))
        return " ".join(word for word in kept.split(" ") if word)

    @F.pandas_udf("string")
    def all_plain(batch: pd.Series) -> pd.Series:
        return batch.map(plain)

    return all_plain(names)


def _part(length: Column, part: int, shift: int = 0) -> Column:
    """One of the equal parts of a name of ``length``, looked for ``shift`` places on."""
    start = F.floor(length * part / PARTS).cast("int")
    end = F.floor(length * (part + 1) / PARTS).cast("int")
    text = F.substring("name", start + (shift + 1), end - start)
    return F.struct(length.alias("length"), F.lit(part).alias("part"), text.alias("text"))


def _alike(heads: DataFrame) -> DataFrame:
    """Pairs of heads (a, b) that share a value and have names at most two edits apart.

    Two edits leave one of three parts of the shorter name whole, and move it by no
    more places than there are edits on either side of it. So names meet by equality
    of such parts, and only those that do are compared.
    """
    length = F.length("name")
    own = [_part(length, part) for part in range(PARTS)]
    sought = []
    for longer in range(MAX_EDITS + 1):
        for part in range(PARTS):
            after = MAX_EDITS - part
            for shift in range(max(-part, longer - after), min(part, longer + after) + 1):
                sought.append(_part(length - longer, part, shift))
    named = heads.where("name <> ''")
    shorter = named.select("shared", F.col("head").alias("a"), F.col("name").alias("one"), F.explode(F.array(*own)).alias("part"))
    longer = named.select(
        "shared", F.col("head").alias("b"), F.col("name").alias("other"), F.explode(F.array_distinct(F.array(*sought))).alias("part")
    )
    return (
        shorter.select("shared", "a", "one", "part.*")
        .join(longer.select("shared", "b", "other", "part.*"), ["shared", "length", "part", "text"])
        .where("a <> b")
        .where(F.levenshtein("one", "other", MAX_EDITS) >= 0)
        .select("a", "b")
    )


def _written(rows: DataFrame, label: str) -> DataFrame:
    folder = work_area(rows.sparkSession, label)
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def _smallest_linked(links: DataFrame) -> DataFrame:
    """(key, least) for every key of ``links`` (a, b) that a smaller one can be reached from.

    Keys hand their larger neighbours to their smallest one, then themselves and their
    smaller neighbours, until every key is linked with the smallest of all alone.
    """
    down = _written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    while True:
        every = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _written(every.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "least")
        handed = _written(every.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(), "links")
        least = _written(handed.groupBy("a").agg(F.min("b").alias("least")), "least")
        joined = handed.join(least, "a")
        itself = joined.select("a", F.col("least").alias("b"))
        others = joined.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        after = _written(itself.unionByName(others).distinct(), "links")
        if after.exceptAll(down).isEmpty() and down.exceptAll(after).isEmpty():
            return after.select(F.col("a").alias("customer_id"), F.col("b").alias("person_id"))
        down = after


def customer_identities(customers: DataFrame) -> DataFrame:
    """The person behind each customer key: customer_id, person_id, key_count.

    Two customer rows are the same person's if at least two of these agree: the birth
    date, the e-mail address (an @ in it; case and outer spaces aside) and the name (at
    most two characters inserted, deleted or replaced; case, accents and needless spaces
    aside). What is missing agrees with nothing. Persons are joined through any number
    of keys; person_id is their smallest key and key_count the number of their keys.

    Rows that agree exactly are first linked with one head for each group, so a value
    that very many customers share gives one link for each, not one for each pair. Only
    heads are then searched for names that are merely alike.
    """
    email = F.lower(F.trim("email"))
    rows = (
        customers.where(F.col("customer_id").isNotNull())
        .select("customer_id", "name", F.col("birth_date").cast("string").alias("birth"), F.when(email.contains("@"), email).alias("email"))
        .distinct()
        .withColumn("name", plain_name("name"))
    )
    birth, email, name = F.col("birth"), F.col("email"), F.col("name")
    agreeing = [
        (birth.isNotNull() & email.isNotNull(), F.concat_ws(" ", birth, email), F.lit("")),
        (birth.isNotNull() & (name != ""), birth, name),
        (email.isNotNull() & (name != ""), email, name),
    ]
    claims = F.array(*[F.when(known, F.struct(shared.alias("shared"), named.alias("name"))) for known, shared, named in agreeing])
    claims = _written(rows.select("customer_id", F.explode(F.array_compact(claims)).alias("claim")).select("customer_id", "claim.*").distinct(), "claims")
    heads = _written(claims.groupBy("shared", "name").agg(F.min("customer_id").alias("head")), "heads")
    equal = claims.join(heads, ["shared", "name"]).select(F.col("customer_id").alias("a"), F.col("head").alias("b"))
    persons = _smallest_linked(equal.unionByName(_alike(heads)))
    found = (
        rows.select("customer_id").distinct()
        .join(persons, "customer_id", "left")
        .withColumn("person_id", F.coalesce("person_id", "customer_id"))
    )
    return found.join(found.groupBy("person_id").agg(F.count("*").alias("key_count")), "person_id").select(
        "customer_id", "person_id", "key_count"
    )
