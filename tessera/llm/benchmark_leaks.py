"""Benchmark items that leaked into a corpus, found with built-in Spark functions only.

A document is compared with an item over windows of the item's own length. Windows are
placed where the document repeats word shingles of the item. Each gets a 64-bit SimHash of
its weighted shingles, and an index on ``BLOCKS`` parts of the hash finds every window
within ``BLOCKS - 1`` differing bits of its item. Those are verified by the exact weighted
similarity of their shingle sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import load, materialize

SHINGLE_WORDS = 5
BLOCKS = 16

#: 64-bit words of the filter through which shingles are looked up during the scan (128 KB).
FILTER_WORDS = 1 << 14


def word_list(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), "[^\\p{L}\\p{N}]+"), "")


def _shingle(words: Column, at: Column) -> Column:
    return F.xxhash64(F.slice(words, at, SHINGLE_WORDS))


def _starts(words: Column) -> Column:
    last = F.size(words) - SHINGLE_WORDS + 1
    return F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))


def _filter_of(shingles: DataFrame) -> Column:
    """A bit for every shingle, as one constant array of bounded size."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned("shingle", 58).cast("int"))
    marks = shingles.groupBy(F.pmod("shingle", F.lit(FILTER_WORDS)).alias("word")).agg(F.bit_or(bit).alias("bits"))
    words = dict(marks.collect())
    return F.split(F.lit(",".join(str(words.get(i, 0)) for i in range(FILTER_WORDS))), ",").cast("array<bigint>")


def _sim_hash(shingles: DataFrame, key: list[str]) -> DataFrame:
    """SimHash of the weighted shingles of each key."""
    votes = [F.sum(F.when(F.getbit("shingle", F.lit(i)) == 1, F.col("weight")).otherwise(-F.col("weight"))).alias(f"v{i}")
             for i in range(64)]
    bits = [F.when(F.col(f"v{i}") > 0, F.lit(1 << i if i < 63 else -(1 << 63)).cast("long")).otherwise(F.lit(0).cast("long"))
            for i in range(64)]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return shingles.groupBy(*key).agg(*votes).select(*key, total.alias("simhash"))


def _blocks(hashes: DataFrame) -> DataFrame:
    """Each hash once per block, with the number and the value of the block."""
    width = 64 // BLOCKS
    parts = [F.struct(F.lit(i).alias("block"), F.shiftrightunsigned("simhash", i * width).bitwiseAND((1 << width) - 1)
                      .alias("value")) for i in range(BLOCKS)]
    return hashes.withColumn("part", F.explode(F.array(*parts))).select("*", "part.block", "part.value").drop("part")


def find_leaks(documents: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """Documents that contain a benchmark item, exactly or nearly.

    Words are runs of letters and digits, lower-cased. A shingle of five words weighs the
    more, the fewer items have it. A window of an item's length leaks the item if shared
    shingles make up at least ``percent`` per cent of the weight of all shingles of both.
    Returns ``doc_id``, ``item_id``, ``at`` (first word of the best window, from 0) and
    ``similarity``, one row per document and item. Null texts and items of fewer than
    five words match nothing; documents shorter than an item are compared whole. Rows that
    repeat a doc_id count as one document.
    """
    items = benchmark.select("item_id", word_list(F.col("text")).alias("words"))
    items = items.where(F.size("words") >= SHINGLE_WORDS).withColumn("n", F.size("words"))
    placed = items.select("item_id", "n", "words", F.explode(_starts(F.col("words"))).alias("at")).select(
        "item_id", "n", "at", _shingle(F.col("words"), F.col("at")).alias("shingle"))
    weights = placed.groupBy("shingle").agg(F.count_distinct("item_id").alias("items"))
    total = items.count()
    weigh = F.log1p(F.lit(float(max(total, 1))) / F.coalesce("items", F.lit(1)))
    item_shingles = materialize(placed.select("item_id", "n", "shingle").distinct().join(weights, "shingle")
                                .select("item_id", "n", "shingle", weigh.alias("weight")), "item-shingles")
    marks = _filter_of(item_shingles.select("shingle"))

    def marked(words: Column, at: Column) -> Column:
        shingle = _shingle(words, at)
        word = F.get(marks, F.pmod(shingle, F.lit(FILTER_WORDS)).cast("int"))
        return F.getbit(word, F.shiftrightunsigned(shingle, 58).cast("int")) == 1

    # Where documents repeat shingles of an item, and the window that each place suggests.
    texts = documents.select("doc_id", word_list(F.col("text")).alias("words")).where("doc_id is not null")
    hits = texts.select("doc_id", "words", F.filter(_starts(F.col("words")), lambda i: marked(F.col("words"), i)).alias("hits"))
    # The outer form keeps Spark from testing the array before it is built, word list and all.
    hits = hits.select(
        "doc_id", F.explode_outer(F.transform("hits", lambda i: F.struct(i.alias("place"), _shingle(F.col("words"), i).alias("shingle"))))
        .alias("hit")).select("doc_id", "hit.*").where("shingle is not null")
    # A similar window repeats most shingles; each word put in or left out costs four and shifts the rest.
    size = F.col("n") - SHINGLE_WORDS + 1
    share = percent / 100
    windows = materialize(
        hits.join(placed, "shingle").groupBy("doc_id", "item_id", "n", (F.col("place") - F.col("at")).alias("start"))
        .agg(F.count_distinct("place").alias("same"))
        .where(F.col("same") * (1 + (1 - share) * size / (SHINGLE_WORDS - 1)) >= share * size * 0.999)
        .select("doc_id", "item_id", "n", F.greatest("start", F.lit(0)).alias("start")).distinct(), "leak-windows")

    key = ["doc_id", "item_id", "start"]
    within = F.slice("words", F.col("start") + 1, F.col("n"))
    window_shingles = (
        texts.join(windows, "doc_id").select(*key, within.alias("words"))
        .select(*key, F.explode_outer(F.array_distinct(F.transform(_starts(F.col("words")), lambda i: _shingle(F.col("words"), i))))
                .alias("shingle")).where("shingle is not null").distinct().join(weights, "shingle", "left").select(*key, "shingle", weigh.alias("weight")))
    window_shingles = materialize(window_shingles, "window-shingles")

    indexed = _blocks(_sim_hash(item_shingles, ["item_id"])).withColumnRenamed("simhash", "item_hash")
    near = (_blocks(_sim_hash(window_shingles, key)).join(indexed, ["item_id", "block", "value"])
            .where(F.bit_count(F.col("simhash").bitwiseXOR(F.col("item_hash"))) < BLOCKS).select(*key).distinct())

    weight_of = item_shingles.groupBy("item_id").agg(F.sum("weight").alias("item_weight"))
    shared = (window_shingles.join(near, key)
              .join(item_shingles.select("item_id", "shingle", F.lit(1).alias("found")), ["item_id", "shingle"], "left")
              .groupBy(*key).agg(F.sum("weight").alias("all"), F.sum(F.when(F.col("found") == 1, F.col("weight"))).alias("both"))
              .join(weight_of, "item_id"))
    similar = shared.withColumn("similarity", F.col("both") / (F.col("all") + F.col("item_weight") - F.col("both")))
    return (similar.where(F.col("similarity") >= share - 1e-9).groupBy("doc_id", "item_id")
            .agg(F.max_by(F.struct(F.col("start").alias("at"), "similarity"), F.struct("similarity", -F.col("start"))).alias("best"))
            .select("doc_id", "item_id", "best.at", "best.similarity"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of the ``benchmark`` table that occur in the ``documents`` table."""
    return find_leaks(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
