"""Mixing sources to target weights along a curriculum that changes over training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney.llm.common import WORD_PATTERN, documents

# Documents whose sizes are summed in one sorted run; the number of runs follows the corpus.
RUN_ROWS = 10_000
# A source may be repeated so often at most.
MAX_REPEATS = 3
# (weight at the start, weight at the end) for the first, second, third source and so on,
# repeating. Each line's mean over training is the source's overall weight: 1, 2 and 3.
SCHEDULES = ((1.5, 0.5), (2.0, 2.0), (2.0, 4.0))


def source_targets(sizes: dict, schedules=SCHEDULES, max_repeats: int = MAX_REPEATS) -> dict:
    """Share the total size out by each source's weight integrated over training.

    No source is asked for more than ``max_repeats`` times its size; what it can't give is shared
    among the others by weight. Sources take schedules in code-point order, null last."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode("utf-8", "surrogatepass")))
    weight = {s: sum(schedules[i % len(schedules)]) / 2 for i, s in enumerate(order)}
    targets, left, open_sources = {}, float(sum(sizes.values())), list(order)
    while open_sources:
        share = left / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if share * weight[s] > max_repeats * sizes[s]]
        for s in full or open_sources:
            targets[s] = float(max_repeats * sizes[s]) if full else share * weight[s]
            left -= targets[s]
        open_sources = [s for s in open_sources if s not in targets]
    return targets


def assign_positions(docs: DataFrame, text_column: str = "text", source_column: str = "source",
                     id_column: str = "doc_id", schedules=SCHEDULES, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Give every document the points of training, from 0 to 1, at which it is read.

    A source's documents stand in a fixed shuffled order, repeated as its target needs. The words
    before a copy are the demand it must wait for; inverting the source's cumulative demand, the
    integral of its weight line, turns them into a position. A copy is taken when its middle lies
    within the target, so a source misses its target by half a document at most.

    Returns the struct ``document`` (the row as it came, whatever its columns are called) with
    ``size`` (words; null text: 0), ``source_size``, ``target`` and ``positions`` (empty when the
    document isn't taken). Documents without words are never taken. Repeated rows are rows of
    their own; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.struct("*").alias("document"), F.col(source_column).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.col(id_column)).alias("place"), F.col(id_column).alias("tie"))
    # One row per source, which is a setting-sized table.
    totals = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    targets = source_targets({r["source"]: r["size"] for r in totals}, schedules, max_repeats)
    order = {s: i for i, s in enumerate(sorted(targets, key=lambda s: (s is None, (s or "").encode("utf-8", "surrogatepass"))))}
    plan = spark.createDataFrame(
        [(r["source"], r["size"], targets[r["source"]], *map(float, schedules[order[r["source"]] % len(schedules)])) for r in totals],
        "source string, source_size long, target double, first double, last double")
    runs = max(1, sum(r["n"] for r in totals) // RUN_ROWS)
    rows = rows.withColumn("run", F.pmod("place", F.lit(runs)))

    by_run = rows.groupBy("source", "run").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_run.select("source", "run", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("run_start"))
    within = Window.partitionBy("source", "run").orderBy("place", "tie", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = (placed.join(F.broadcast(starts.withColumnsRenamed({"source": "s", "run": "r"})),
                          F.col("source").eqNullSafe(F.col("s")) & (F.col("run") == F.col("r")))
              .drop("s", "r")
              .join(F.broadcast(plan.withColumnRenamed("source", "s")), F.col("source").eqNullSafe(F.col("s"))).drop("s"))

    middle = F.col("run_start") + F.col("before") + F.col("size") / 2
    passes = F.when(F.col("size") > 0, F.greatest(F.lit(0), F.floor((F.col("target") - middle) / F.col("source_size")) + 1)).otherwise(0)

    def position(number):
        # share = (first * t + (last - first) * t^2 / 2) / mean weight, solved for t
        share = (middle + number * F.col("source_size")) / F.col("target")
        slope, area = F.col("last") - F.col("first"), (F.col("first") + F.col("last")) / 2
        return F.when(slope == 0, share).otherwise((F.sqrt(F.col("first") ** 2 + 2 * slope * area * share) - F.col("first")) / slope)

    taken = F.when(passes > 0, F.transform(F.sequence(F.lit(0).cast("long"), passes.cast("long") - 1), position))
    return placed.select("document", "size", "source_size", "target",
                         F.coalesce(taken, F.array().cast("array<double>")).alias("positions"))


def in_training_order(placed: DataFrame) -> DataFrame:
    """Every copy that the mix takes, with its ``position`` and whole document, sorted by position."""
    return placed.withColumn("position", F.explode("positions")).drop("positions").orderBy("position")


def training_order(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every taken copy with the columns of ``docs``, sorted by training position."""
    return in_training_order(assign_positions(docs, **options).select("document", "positions")).select("document.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document does the training mix take?  Counted in the texts of the mixed corpus."""
    placed = assign_positions(documents(spark, folder)).withColumn("row", F.monotonically_increasing_id())
    known = [F.col("document.doc_id").alias("doc_id"), "size", "source_size", "target"]
    copies = in_training_order(placed).select("row", *known, F.regexp_count("document.text", F.lit(WORD_PATTERN)).alias("words"), "position")
    taken = copies.groupBy("row", "doc_id", "size", "source_size", "target").agg(
        F.sum("words").alias("taken"), F.array_sort(F.collect_list("position")).alias("positions")).drop("row")
    left_out = placed.where(F.size("positions") == 0).select(*known, F.lit(0).cast("long").alias("taken"), "positions")
    return taken.unionByName(left_out)
