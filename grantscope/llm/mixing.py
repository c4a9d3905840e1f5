"""Mix sources to target weights by repeating documents.

Word counts are summed per source, each source gets a share of the mix, and
the share divided by its words is the source's repetition rate.  A document is
emitted ``floor(rate)`` times, plus one copy more with a probability equal to
the rate's fraction, drawn from a hash of its id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantscope.plans.materialize import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2.0
#: Seeds of the draw that are tried for each source; the one whose words come nearest to the target is used.
SEEDS = 64


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def draw(seed: Column, doc_id: Column) -> Column:
    """A number from 0 up to 1 that depends on the seed and the document alone."""
    return F.shiftrightunsigned(F.xxhash64(seed, doc_id), 11) / F.lit(float(1 << 53))


def source_rates(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """``(source, source_size, target, rate)`` from ``sizes(source, size)``.

    Sources in code point order, null last, take the weights in turn and share ``total_share`` of all words
    by them.  A target stops at ``most`` times its source's words, and the excess goes to the others by
    weight.  With sources ordered by words per weight, those that stop come first, so running sums tell
    where the others' common level lies.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    each = by_source.select("*", weight.alias("weight"), (F.col("source_size") * float(most)).alias("cap"))
    rising = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = rising.rowsBetween(Window.unboundedPreceding, -1), rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * total_share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    # The level if all sources before this one stop; it is highest when exactly those stop that must.
    levels = each.withColumn("level", left / F.sum("weight").over(after))
    target = F.least("cap", F.col("weight") * F.max("level").over(everything))
    return levels.select("source", "source_size", target.alias("target")).withColumn(
        "rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    )


def plan_mix(docs: DataFrame, seeds: int = SEEDS) -> tuple[DataFrame, DataFrame]:
    """``(sizes, sources)`` for ``docs(doc_id, text, source)``.

    ``sizes`` has ``(doc_id, source, size)`` per row, ``sources`` one row ``(of, source_size, target, rate,
    seed)`` per source.  The extra copy is drawn with as many seeds as ``seeds`` in one pass, and the draw
    whose total comes nearest to the source's target is kept, so that small sources meet theirs as well.
    """
    sizes = materialize(docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size")))
    rates = materialize(source_rates(sizes).withColumnRenamed("source", "of"))
    rated = sizes.join(rates, F.col("source").eqNullSafe(F.col("of")))
    drawn = [F.sum(F.when(extra_copy(F.lit(n), F.col("doc_id"), F.col("rate")), F.col("size")).otherwise(0)).alias(f"s{n}") for n in range(seeds)]
    totals = rated.groupBy("of", "source_size", "target", "rate").agg(*drawn)
    missed = lambda n: F.abs(F.col(f"s{n}") + F.floor("rate") * F.col("source_size") - F.col("target"))
    best = F.array_min(F.array(*[F.struct(missed(n).alias("miss"), F.lit(n).alias("seed")) for n in range(seeds)]))["seed"]
    return sizes, materialize(totals.select("of", "source_size", "target", "rate", best.alias("seed")))


def extra_copy(seed: Column, doc_id: Column, rate: Column) -> Column:
    """Whether a document gets a copy beyond ``floor(rate)``; rows that repeat a doc_id are drawn alike."""
    return draw(seed, doc_id) < rate - F.floor(rate)


def copies(doc_id: Column) -> Column:
    return F.floor("rate").cast("int") + extra_copy(F.col("seed"), doc_id, F.col("rate")).cast("int")


def mix_sources(docs: DataFrame) -> DataFrame:
    """``docs`` with each document as often as the mix takes it; copies are equal rows.

    A null source is a source of its own.  A source without any words has no target and gives no copies.
    """
    _, sources = plan_mix(docs)
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    planned = docs.select(row).join(sources, F.col("row.source").cast("string").eqNullSafe(F.col("of")))
    times = copies(F.col("row.doc_id"))
    return planned.where(times > 0).select("row", F.explode(F.sequence(F.lit(1), times))).select("row.*")


def mixed_documents(spark, tables_dir: str) -> DataFrame:
    """How many words the mix takes of each document of the ``documents`` table."""
    sizes, sources = plan_mix(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    mix = sizes.join(sources, F.col("source").eqNullSafe(F.col("of")))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * copies(F.col("doc_id"))).alias("taken"))
