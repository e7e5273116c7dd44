"""Mix sources to target weights by upsampling and downsampling documents, without a global sort.

Each source is repeated for as many full passes as fit in its target. The remainder is sampled by
hashing document ids: documents whose hash is below a threshold get one extra copy. The threshold
comes from a histogram of sizes over the leading hash bits; only the bucket containing the target is
refined with further bits. Hashes do not depend on the budget, so the mix for a smaller budget is a
subset of the mix for a larger one. Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from ratebook.operators.joins import Lookup
from ratebook.operators.ranking import with_rank
from ratebook.sinks.scratch import materialize, materialize_with_metrics

_SAMPLE_HASH_BITS = 60
_BUCKET_BITS = 10
_RESULT_COLUMNS = ("budget", "size", "source_size", "target", "copies")


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = docs.select(
        "source",
        lit(0).alias("all"),
        isnull("source").alias("is_null"),
        coalesce("source", lit("")).alias("name"),
    ).distinct()
    ranked = with_rank(materialize(sources), ["all"], ["is_null", "name"], "rank")
    weight_index = ((col("rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source", lit([float(w) for w in weights])[weight_index].alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    budgets: Sequence[float] = (1.0,),
    max_passes: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row once per ``budget``, with its number of ``copies`` in the mix.

    A budget is a fraction of the total ``size`` of all documents, allocated to sources by
    ``weight``. Each ``target`` is capped at ``max_passes`` times its ``source_size``; the excess is
    redistributed to the other sources by weight. Documents are never split, so a source misses its
    target by at most half a document. The result depends only on the rows and the seed.

    A null source is treated as its own source. Missing weights default to 0, and duplicate weights
    are summed. A null size counts as 0, and documents of size 0 are never sampled. Rows of a source
    with the same id, or with null ids, all count toward its size and get the same number of copies.
    Empty input gives empty output. Existing columns with the output names are overwritten.
    """
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct("source").alias("group")
    sample_hash = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id"), 64 - _SAMPLE_HASH_BITS
    )
    hashed_docs = docs.select(
        struct("*").dropFields(*_RESULT_COLUMNS).alias("doc"),
        source_key,
        coalesce(size.cast("long"), lit(0)).alias("size"),
        sample_hash.alias("ticket"),
    )
    hashes = materialize(hashed_docs.drop("doc"))
    sources = materialize(
        hashes.unionByName(
            weights.select(source_key, "weight"), allowMissingColumns=True
        )
        .groupBy("group")
        .agg(
            F.sum("size").alias("source_size"),
            F.sum("weight").cast("double").alias("weight"),
        )
        .fillna(0, ["source_size", "weight"])
    )
    targets = reduce(
        DataFrame.union,
        (_compute_source_targets(sources, b, max_passes) for b in set(budgets)),
    )
    plan = targets.join(
        _compute_sampling_thresholds(hashes, targets), ["group", "budget"], "left"
    )

    extra_copy = when(col("ticket") < col("threshold"), 1).otherwise(0)
    copies = when(col("size") > 0, col("passes") + extra_copy).otherwise(0)
    return (
        Lookup(plan)
        .attach(hashed_docs, ["group"], spread_by=["ticket"])
        .withColumn("copies", copies.cast("int"))
        .select("doc.*", *_RESULT_COLUMNS)
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a 1-based ``copy`` number."""
    copy_number = explode(array_remove(sequence(lit(0), "copies"), 0))
    return mixed.withColumn("copy", copy_number)


def _compute_source_targets(
    sources: DataFrame, budget: float, max_passes: int
) -> DataFrame:
    """Compute each source's target as full ``passes`` plus a remaining size, ``wanted``."""
    size = col("source_size")
    weight = col("weight")
    max_size = (size * max_passes).cast("double")
    # Water-filling: raise the size per unit of weight until no further source reaches its cap.
    size_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * size_per_weight >= max_size
        total_size, capped_size, uncapped_weight, n_capped = sources.agg(
            F.sum(size),
            F.sum(when(is_capped, size).otherwise(0)) * max_passes,
            F.sum(when(~is_capped, weight)),
            count_if(is_capped),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            break
        size_per_weight = (budget * total_size - capped_size) / uncapped_weight
        prev_n_capped = n_capped

    target = least(weight * size_per_weight, max_size)
    rounded_target = F.round(target).cast("long")
    pass_size = greatest(size, lit(1))
    return sources.select(
        "group",
        lit(float(budget)).alias("budget"),
        "source_size",
        target.alias("target"),
        call_function("div", rounded_target, pass_size).alias("passes"),
        (rounded_target % pass_size).alias("wanted"),
    )


def _compute_sampling_thresholds(hashes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash threshold per source and budget whose sample size is closest to ``wanted``."""
    candidates = hashes.filter(col("size") > 0).withColumn(
        "parent", lit(0).cast("long")
    )
    searches = targets.select(
        "group", "budget", "wanted", lit(0).cast("long").alias("parent")
    )
    cumulative_window = Window.partitionBy("group", "parent").orderBy("bucket")

    for shift in reversed(range(0, _SAMPLE_HASH_BITS, _BUCKET_BITS)):
        histogram = (
            candidates.groupBy(
                "group", "parent", shiftright("ticket", shift).alias("bucket")
            )
            .agg(
                F.sum("size").alias("size"),
                F.min("ticket").alias("lowest"),
                F.max("ticket").alias("highest"),
            )
            .withColumn("before", F.sum("size").over(cumulative_window) - col("size"))
        )
        boundaries, metrics = materialize_with_metrics(
            histogram.join(searches, ["group", "parent"])
            .withColumn("wanted", col("wanted") - col("before"))
            .filter(col("wanted").between(0, col("size") - 1)),
            divisible=count_if(col("lowest") < col("highest")),
        )
        if not metrics["divisible"]:
            break
        searches = boundaries.select(
            "group", "budget", "wanted", col("bucket").alias("parent")
        )
        boundary_lookup = Lookup(searches.select("group", "parent").distinct())
        candidates = candidates.withColumn("parent", shiftright("ticket", shift))
        candidates = materialize(
            boundary_lookup.attach(
                candidates, ["group", "parent"], spread_by=["ticket"]
            )
        )

    round_up = (2 * col("wanted") > col("size")).cast("long")
    return boundaries.select(
        "group", "budget", (col("lowest") + round_up).alias("threshold")
    )
