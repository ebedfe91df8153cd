"""Mix document sources to target weights, choosing documents by hash thresholds.

Every document has a fixed hash. Words are summed by source and hash bucket; the bucket
in which a source reaches its budget is split once more, into finer buckets; and the
two bucket numbers form a threshold that a plain filter applies. Nothing is sorted, a
source may hold any share of the rows, and a larger budget keeps every document that a
smaller one kept. All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.store import stored
from marquee.llm.text import read_documents
from marquee.session import checked_broadcast

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
BUCKET_BITS = 12

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in a text; zero for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, share=TOTAL_SHARE, repeats=MAX_REPEATS) -> DataFrame:
    """Add ``target``, the words to take, to a table of ``source`` and ``source_size``.

    Sources take the weights in turn, in the order of their names' code points, null
    last. Together they get ``share`` times all words, in proportion to their weights;
    none gets more than ``repeats`` times its own words, and what it cannot use goes to
    the others. That is one common level of words per unit of weight, at which some
    sources are full: the sources are put in the order in which they fill up, and the
    level is that of the first one that the words left over no longer fill.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_full_level = Window.orderBy("full_level", F.col("source").asc_nulls_last())
    before = by_full_level.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_full_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    in_full_order = by_full_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    everything = Window.partitionBy()
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    left = F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("full").over(before), F.lit(0.0))
    return (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
        .withColumn("full", F.col("source_size") * float(repeats))
        .withColumn("full_level", F.col("full") / F.col("weight"))
        .withColumn("level", left / F.sum("weight").over(onwards))
        .withColumn("level", F.first(F.when(F.col("level") <= F.col("full_level"), F.col("level")), True).over(in_full_order))
        .withColumn("target", F.coalesce(F.least(F.col("weight") * F.col("level"), "full"), "full"))
        .select(*sizes.columns, "target")
    )


def _running(sums: DataFrame, bucket: str) -> DataFrame:
    """Add the words of a source's buckets up to each one."""
    upto = Window.partitionBy("key").orderBy(bucket).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return sums.withColumn("upto", F.sum("words").over(upto))


def _edges(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """The buckets below which each source's documents are taken once more: ``edge``, and
    ``last`` among the finer buckets of ``edge`` itself."""
    coarse = _running(rows.groupBy("key", "bucket").agg(F.sum("size").alias("words")), "bucket")
    reached = coarse.join(plan, "key").filter(F.col("upto") > F.col("budget"))
    rest = F.col("budget") - F.col("upto") + F.col("words")
    edges = reached.groupBy("key").agg(F.min(F.struct(F.col("bucket").alias("edge"), rest.alias("rest"))).alias("e"))
    inside = rows.join(F.broadcast(edges.select("key", "e.*")), "key").filter(F.col("bucket") == F.col("edge"))
    fine = _running(inside.groupBy("key", "edge", "rest", "finer").agg(F.sum("size").alias("words")), "finer")
    # A finer bucket is taken when that brings the sum nearer to the budget.
    near = F.when(F.col("upto") - F.col("words") / 2 <= F.col("rest"), F.col("finer"))
    return fine.groupBy("key", "edge").agg(F.coalesce(F.max(near), F.lit(-1)).alias("last"))


def _placed(docs: DataFrame) -> DataFrame:
    """Add each document's source key and its place among the hash buckets."""
    place = F.xxhash64("doc_id", "text")
    within = 2**BUCKET_BITS - 1
    return docs.withColumns(
        {
            "key": F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")),
            "bucket": F.shiftright(place, 40).bitwiseAND(within),
            "finer": F.shiftright(place, 20).bitwiseAND(within),
        }
    )


def _plan(rows: DataFrame, weights, share, repeats) -> DataFrame:
    """Per source: its target, how often all its documents are taken, and the bucket
    threshold below which they are taken once more."""
    sizes = rows.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    times = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = stored(
        source_targets(sizes, weights, share, repeats)
        .withColumn("times", times)
        .withColumn("budget", F.col("target") - F.col("times") * F.col("source_size")),
        "mix-targets",
    )
    return stored(plan.join(_edges(rows, plan), "key", "left").drop("source", "budget"), "mix-plan")


def _copies() -> Column:
    """How often a document is taken: its place against its source's threshold."""
    below = (F.col("bucket") < F.col("edge")) | ((F.col("bucket") == F.col("edge")) & (F.col("finer") <= F.col("last")))
    return F.col("times") + F.coalesce(below, F.lit(False)).cast("long")


def _sizes(docs: DataFrame) -> DataFrame:
    placed = _placed(docs.select("doc_id", "text", "source")).withColumn("size", word_count(F.col("text")))
    return stored(placed.drop("text"), "mix-sizes")


def mix_sources(docs: DataFrame, weights=WEIGHTS, share=TOTAL_SHARE, repeats=MAX_REPEATS) -> DataFrame:
    """One row per document: ``doc_id``, its ``size`` in words, its source's
    ``source_size`` and ``target``, and the words ``taken`` from it, repeats counted.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored. Every
    source's taken words come as near to its target as its finest buckets allow, and no
    document is taken more than ``repeats`` times. A null or empty text has no words, a
    null source is a source, and equal rows are taken together. Reruns take the same
    documents. The text is read once; later steps use a table of sizes and buckets.
    """
    rows = _sizes(docs)
    mixed = rows.join(checked_broadcast(_plan(rows, weights, share, repeats)), "key")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * _copies()).alias("taken"))


def mixed_documents(docs: DataFrame, weights=WEIGHTS, share=TOTAL_SHARE, repeats=MAX_REPEATS) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken, columns unchanged."""
    plan = checked_broadcast(_plan(_sizes(docs), weights, share, repeats))
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    placed = _placed(docs.select("doc_id", "text", "source", whole)).join(plan, "key")
    return placed.select("row", F.explode(F.array_repeat(F.lit(1), _copies().cast("int")))).select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the default mix takes from every document."""
    return mix_sources(read_documents(spark, data_dir))
