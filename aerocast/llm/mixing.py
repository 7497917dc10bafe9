"""Mix sources to target weights by Pareto order sampling.

Each source gets a share of all words. A source whose target is r times its size is taken
floor(r) times as a whole; the rest of the target is a sample without replacement. In it, longer
documents are more likely than short ones, as they hold more connected text: the probability of
inclusion grows with the logarithm of a document's length, up to 1. Documents are ranked by their
random odds divided by their inclusion odds, and taken in that order up to the rest in words. The
cut in that order is found by counting words in ever finer ranges of the rank, so no source is ever
sorted or gathered in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerocast.operators.ranking import global_rank
from aerocast.session import cut_lineage

MAX_REPEATS = 3
WORD = r"[^ \t-\r]+"
# A rank is a whole number below 2^48, cut in four steps of 12 bits.
RANK_BITS, STEP_BITS = 48, 12


def word_count(text: Column) -> Column:
    """Runs of characters other than white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sizes: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, .., ``cycle``, repeating over the sources by code point, null last."""
    order = [F.col("source").isNull(), F.col("source")]
    return global_rank(sizes, order, "_rank").withColumn("weight", (F.col("_rank") % cycle + 1).cast("double")).drop("_rank")


def source_targets(weighted: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add ``target``: the words to take of each source (columns ``source``, ``source_size``, ``weight``).

    The targets share the size of all sources by weight. None exceeds ``max_repeats`` times its
    source's size; what is cut off is shared again by weight among the others.
    """
    most = F.col("source_size") * F.lit(float(max_repeats))
    full, level = F.lit(False), 0.0
    while True:
        # Words for each unit of weight, once the sources known to be full have theirs.
        row = weighted.agg(F.sum("source_size").alias("all"), F.sum(F.when(full, most).otherwise(0.0)).alias("taken"),
                           F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("weight")).first()
        if not row["weight"]:
            break
        now = (row["all"] - row["taken"]) / row["weight"]
        if now <= level:
            break
        level = now
        full = F.col("weight") * F.lit(level) >= most
    return weighted.withColumn("target", F.least(most, F.col("weight") * F.lit(level)))


def _length_class(text: Column) -> Column:
    # Binary digits of the number of characters: one more for twice the length.
    return F.length(F.bin(F.coalesce(F.char_length(text), F.lit(0)))).cast("long")


def inclusion_levels(classes: DataFrame) -> DataFrame:
    """Per source, the ``level`` at which its sample is expected to hold ``rest`` words.

    ``classes`` has a row per source and length class: ``source_no``, ``rest``, ``length`` and
    ``size`` (words). A document is included with probability ``level * length``, at most 1.
    """
    longest_first = Window.partitionBy("source_no").orderBy(F.desc("length"))
    upto = F.sum("size").over(longest_first)
    weighted = F.col("length") * F.col("size")
    # Longer classes are taken in full; this one and the shorter ones share what is then left.
    shared = F.sum(weighted).over(Window.partitionBy("source_no").orderBy("length"))
    found = classes.withColumns({"left": F.col("rest") - upto + F.col("size"), "shared": shared})
    fits = found.filter("shared > 0 AND left * length <= shared")
    return fits.groupBy("source_no").agg(F.max_by(F.col("left") / F.col("shared"), "length").alias("level"))


def _random_rank(level: Column, length: Column, draw: Column) -> Column:
    # Random odds over inclusion odds, q, as the whole part of 2^48 q / (1 + q).
    p = F.least(F.lit(1.0), level * length)
    out, into = draw * (1 - p), (1 - draw) * p
    return F.least(F.floor(out / (out + into) * F.lit(float(2**RANK_BITS))), F.lit(2**RANK_BITS - 1)).cast("long")


def _cuts(ranked: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``cut`` to ``plan``: documents of a source with a lower rank belong to its sample."""
    todo = plan.filter("rest > 0").select("source_no", "rest", F.lit(0).cast("long").alias("low"), F.lit(0).cast("long").alias("before"))
    for bits in range(RANK_BITS - STEP_BITS, -1, -STEP_BITS):
        # Words per range of ranks, within the range that holds the source's cut: at most 4096 ranges.
        inside = ranked.join(todo, "source_no").filter(
            F.shiftright("rank", bits + STEP_BITS) == F.shiftright("low", bits + STEP_BITS))
        ranges = inside.groupBy("source_no", "rest", "before", F.shiftright("rank", bits).alias("range")).agg(F.sum("size").alias("size"))
        upto = F.col("before") + F.sum("size").over(Window.partitionBy("source_no").orderBy("range"))
        at = F.struct("range", (F.col("upto") - F.col("size")).alias("before"), "upto")
        held = ranges.withColumn("upto", upto).filter("upto > rest").groupBy("source_no", "rest").agg(F.min(at).alias("at"))
        todo = cut_lineage(held.select("source_no", "rest", F.shiftleft("at.range", bits).alias("low"), "at.before", "at.upto"), "mix-cuts")
    # The documents at the cut itself go in if that brings the sample nearer to the rest.
    nearer = F.col("upto") - F.col("rest") < F.col("rest") - F.col("before")
    cut = todo.select("source_no", (F.col("low") + nearer.cast("long")).alias("cut"))
    # Without a cut in its ranks, a source is sampled as a whole or not at all.
    missing = F.when(F.col("rest") > 0, F.lit(2**RANK_BITS)).otherwise(0).cast("long")
    return plan.join(cut, "source_no", "left").withColumn("cut", F.coalesce("cut", missing))


def _draw(id_col: str, text_col: str, seed: int) -> Column:
    # A uniform number between 0 and 1 that depends on id, text and seed alone.
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col, text_col), 12) + F.lit(0.5)) / F.lit(float(2**52))


def _source_no(source_col: str) -> Column:
    return F.xxhash64(source_col)


def plan_mix(sized: DataFrame, weights: Callable[[DataFrame], DataFrame] = cyclic_weights,
             max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Targets, levels and cuts per source, from the written table of :func:`document_sizes`.

    ``weights`` adds the column ``weight`` to a table of ``source`` and ``source_size``. A null
    source is a source of its own.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = source_targets(cut_lineage(weights(sizes), "source-weights"), max_repeats)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = plan.withColumns({"source_no": _source_no("source"), "whole": F.floor(ratio).cast("int"), "share": ratio - F.floor(ratio)})
    plan = cut_lineage(plan.withColumn("rest", F.round(F.col("share") * F.col("source_size")).cast("long")), "mix-plan")
    numbered = sized.withColumn("source_no", _source_no("source")).join(plan.filter("rest > 0").select("source_no", "rest"), "source_no")
    levels = inclusion_levels(numbered.groupBy("source_no", "rest", "length").agg(F.sum("size").alias("size")))
    plan = cut_lineage(plan.join(levels, "source_no", "left"), "mix-levels")
    ranked = numbered.join(plan.select("source_no", "level"), "source_no").select(
        "source_no", "size", _random_rank(F.col("level"), F.col("length"), F.col("draw")).alias("rank"))
    return cut_lineage(_cuts(ranked, plan).select("source_no", "source_size", "target", "whole", "level", "cut"), "mix-cuts")


def copies(length: Column, draw: Column) -> Column:
    """How often the mix takes a document, beside the columns of its source's plan."""
    sampled = F.when(F.col("level").isNotNull(), _random_rank(F.col("level"), length, draw) < F.col("cut")).otherwise(False)
    return F.col("whole") + sampled.cast("int")


def document_sizes(docs: DataFrame, seed: int = 17, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source") -> DataFrame:
    """A written table of ``doc_id``, ``source``, ``size`` (words), ``length`` (class) and ``draw``, one row per document."""
    return cut_lineage(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                                   word_count(F.col(text_col)).alias("size"), _length_class(F.col(text_col)).alias("length"),
                                   _draw(id_col, text_col, seed).alias("draw")), "document-sizes")


def mix_documents(docs: DataFrame, weights: Callable[[DataFrame], DataFrame] = cyclic_weights, max_repeats: float = MAX_REPEATS,
                  seed: int = 17, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` as the mix takes them: each row from no times to ``max_repeats`` times, columns as they were.

    Null and wordless texts count no words, but are sampled like the others. Reruns agree; rows that
    repeat both id and text are taken together.
    """
    plan = plan_mix(document_sizes(docs, seed, id_col, text_col, source_col), weights, max_repeats)
    renamed = plan.select(*[F.col(c).alias(f"_mix_{c}") for c in plan.columns])
    named = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"), _draw(id_col, text_col, seed).alias("_draw"),
                        _length_class(F.col(text_col)).alias("_length"), _source_no(source_col).alias("_mix_source_no"))
    taken = named.join(renamed, "_mix_source_no").select(
        "_doc", "_length", "_draw", *[F.col(f"_mix_{c}").alias(c) for c in ("whole", "level", "cut")])
    times = taken.select("_doc", copies(F.col("_length"), F.col("_draw")).alias("_times")).filter("_times > 0")
    return times.select("_doc", F.explode(F.sequence(F.lit(1), "_times"))).select("_doc.*")


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that a mix of all sources takes, repeats counted."""
    sized = document_sizes(spark.read.parquet(f"{data_dir}/documents.parquet"))
    planned = sized.withColumn("source_no", _source_no("source")).join(plan_mix(sized), "source_no")
    taken = (copies(F.col("length"), F.col("draw")) * F.col("size")).cast("long")
    return planned.select("doc_id", "size", "source_size", "target", taken.alias("taken"))
