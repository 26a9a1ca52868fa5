"""How quality filters interact: what each one removes, in every order they could run.

Filters overlap, so what one of them removes depends on those before it. Every document is
reduced to the set of filters that it fails, and the corpus to counts of these sets per
source. All orders are then worked out on the counts alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import load, materialize

#: One letter for each filter; a document's failed filters are bits in this order.
FILTERS = "ABCDE"

#: Extends every order by each filter it does not have yet. ``applied`` holds the bits of the
#: filters so far, and ``steps`` what each of them did to the documents that ``sets`` counts.
ORDERS_SQL = """
WITH RECURSIVE orders(part, filter_order, applied, steps) AS (
  SELECT part, '', 0, CAST(array() AS array<struct<letter:string, kept:bigint, removed:bigint,
    redundant:bigint, unique_fails:bigint, good_lost:bigint, toxic_lost:bigint>>)
  FROM {counts}
  UNION ALL
  SELECT part, concat(filter_order, letter), applied | bit, array_append(steps, named_struct(
    'letter', letter,
    'kept', aggregate(sets, 0L, (n, s) -> n + if(s.failed & (applied | bit) = 0, s.docs, 0L)),
    'removed', aggregate(sets, 0L, (n, s) -> n + if(s.failed & (applied | bit) = bit, s.docs, 0L)),
    'redundant', aggregate(sets, 0L, (n, s) -> n + if(s.failed & bit > 0 AND s.failed & applied > 0, s.docs, 0L)),
    'unique_fails', aggregate(sets, 0L, (n, s) -> n + if(s.failed = bit, s.docs, 0L)),
    'good_lost', aggregate(sets, 0L, (n, s) -> n + if(s.failed & (applied | bit) = bit, s.good, 0L)),
    'toxic_lost', aggregate(sets, 0L, (n, s) -> n + if(s.failed & (applied | bit) = bit, s.toxic, 0L))))
  FROM (
    SELECT part, filter_order, applied, steps, sets, letter, 1 << place AS bit
    FROM orders JOIN {counts} USING (part) LATERAL VIEW posexplode(split({filters}, '')) AS place, letter)
  WHERE applied & bit = 0
)
SELECT part, filter_order, steps FROM orders WHERE length(filter_order) = length({filters}) LIMIT ALL
"""


def failed_by_text(text: Column, words: Column) -> Column:
    """Bits of the filters A to D that a text fails.

    A: under 200 words. B: fewer than half of the words are distinct. C: more than 2% of the
    characters are capitals A-Z. D: it has one of ``#$%&*|``.
    """
    failed = [F.size(words) < 200,
              100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
              100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 2 * F.length(text),
              text.rlike("[#$%&*|]")]
    return sum((F.when(rule, 1 << place).otherwise(0) for place, rule in enumerate(failed)), F.lit(0))


def count_failures(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per source (``part``), how many documents fail each set of filters (``sets``).

    Filter E fails a document whose text a smaller doc_id also has. Equal texts are counted
    per source before they meet, so a text with many copies moves as a few rows.
    """
    text = F.coalesce("text", F.lit(""))
    measured = documents.select(
        "doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), text.alias("text"),
        F.regexp_extract_all(text, F.lit(r"[^ \t-\r]+"), F.lit(0)).alias("words"),
    ).select("doc_id", "part", F.sha2("text", 256).alias("same"), failed_by_text(F.col("text"), F.col("words")).alias("failed"))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    labelled = measured.join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])

    group = ["same", "part", "failed", "good", "toxic"]
    rows = labelled.groupBy("doc_id", *group).agg(F.count("*").alias("rows"))
    texts = rows.groupBy(*group).agg(
        F.sum("rows").alias("rows"), F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "rows"))).alias("first"),
        F.sum(F.when(F.col("doc_id").isNull(), F.col("rows")).otherwise(0)).alias("unnumbered"))
    is_first = F.col("first.doc_id") == F.min("first.doc_id").over(Window.partitionBy("same"))
    originals = F.col("unnumbered") + F.when(is_first, F.col("first.rows")).otherwise(0)
    split = texts.withColumn("originals", originals).select("part", "good", "toxic", F.inline(F.array(
        F.struct(F.col("failed"), F.col("originals").alias("docs")),
        F.struct((F.col("failed") + 16).alias("failed"), (F.col("rows") - F.col("originals")).alias("docs")))))
    sets = split.groupBy("part", "failed").agg(
        F.sum("docs").alias("docs"), F.sum(F.col("docs") * F.col("good").cast("long")).alias("good"),
        F.sum(F.col("docs") * F.col("toxic").cast("long")).alias("toxic"))
    return sets.groupBy("part").agg(F.collect_list(F.struct("failed", "docs", "good", "toxic")).alias("sets"))


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, per source.

    ``documents`` needs ``doc_id``, ``text`` and ``source``; ``labels`` needs ``doc_id``, ``quality`` and
    ``toxic``. Returns 600 rows for each source: ``part``, ``filter_order``, ``step`` (1 to 5) and the
    counts after or at that step. ``shapley`` is what the filter removes in all orders together.

    A null text reads as empty, a null source as ''. A repeated row counts again, and fails E
    only if a smaller doc_id has its text; rows without doc_id never fail E. A doc_id with
    several labels has each mark that one of them gives; labels without doc_id belong to no
    document. No documents give no rows.
    """
    spark = documents.sparkSession
    counts = materialize(count_failures(documents, labels), "filter-failures")
    orders = spark.sql(ORDERS_SQL, counts=counts, filters=FILTERS)
    steps = orders.select("part", "filter_order", F.posexplode("steps").alias("place", "at"))
    in_all_orders = Window.partitionBy("part", "at.letter")
    return steps.select(
        "part", "filter_order", (F.col("place") + 1).alias("step"), "at.kept", "at.removed", "at.redundant",
        "at.unique_fails", "at.good_lost", "at.toxic_lost", F.sum("at.removed").over(in_all_orders).alias("shapley"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of five filters over every row of ``documents``."""
    return audit_filters(load(spark, data_dir, "documents"), load(spark, data_dir, "labels"))
