"""VM size clustering by resources, and similarity search over capabilities."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    collect_list,
    expr,
    greatest,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from ratebook.functions.capabilities import capability_entries
from ratebook.functions.json_text import is_array
from ratebook.functions.values import NULL_MARKER
from ratebook.operators.catalog import filter_named_records, filter_resource_records
from ratebook.operators.projection import with_computed
from ratebook.operators.similarity import find_most_similar
from ratebook.schemas.catalog import VIRTUAL_MACHINES
from ratebook.schemas.inputs import SKU_RECORDS
from ratebook.sinks.scratch import materialize
from ratebook.sources.inputs import read_history, read_input

CLUSTERS = 6
MIN_SIMILARITY = 0.5
SIMILARITY_TOLERANCE = 0.05
SIMILARITY_RECALL = 0.9

_POINTS_PER_TASK = 100_000
_SEEDS = range(20)


def cluster_sizes(history: DataFrame, num_clusters: int = CLUSTERS) -> DataFrame:
    """Cluster VM sizes with k-means on log-scaled vCPUs, memory per vCPU and 1 + GPUs."""
    features = expr("array(log2(vcpus), log2(instance_memory / vcpus), log2(1 + gpus))")
    sizes = materialize(
        history.groupBy("name")
        .agg(
            F.max("vcpus").alias("vcpus"),
            F.max("instance_memory").alias("instance_memory"),
            greatest(F.max("instance_storage"), lit(0)).alias("gpus"),
        )
        .filter("vcpus > 0 AND instance_memory > 0")
        .withColumn("point", features)
    )

    # Many sizes have identical features, so cluster the distinct points weighted by count.
    points = sizes.groupBy("point").count()
    point_count = points.count()
    if point_count > num_clusters:
        # Seeded initialization is reproducible only with the same partitioning and row order.
        num_partitions = 1 + point_count // _POINTS_PER_TASK
        sorted_points = points.repartition(
            num_partitions, "point"
        ).sortWithinPartitions("point")
        vector = array_to_vector(col("point"))
        model = _fit_kmeans(sorted_points.withColumn("point", vector), num_clusters)
        clustered = model.transform(sizes.withColumn("point", vector))
    else:
        all_points = points.agg(sort_array(collect_list("point"))).scalar()
        position = array_position(all_points, col("point"))
        clustered = sizes.withColumn("cluster_id", position.cast("int") - 1)
    return clustered.drop("point")


def _fit_kmeans(points: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means to convergence, retrying with a new seed if any cluster is empty."""
    kmeans = KMeans(
        featuresCol="point",
        weightCol="count",
        predictionCol="cluster_id",
        k=num_clusters,
        initSteps=num_clusters,
        tol=1e-9,
        maxIter=300,
    )
    for seed in _SEEDS:
        model = kmeans.setSeed(seed).fit(points)
        if all(model.summary.clusterSizes):
            return model
    raise RuntimeError(f"No start of k-means gave {num_clusters} non-empty classes")


def size_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group VM sizes into six clusters by vCPUs, memory per vCPU and GPUs."""
    return cluster_sizes(read_history(spark, data_dir))


def find_similar_sizes(records: DataFrame) -> DataFrame:
    """Return each VM size's closest match in another family, if one is similar enough.

    Uses each size's latest record with a parseable capability list. The score is the Jaccard
    similarity of the two sizes' sets of (name, value) pairs.
    """
    raw_json = col("capabilities")
    entries = capability_entries(raw_json)
    valid_entries = F.filter(
        entries, lambda e: e["name"].isNotNull() & e["value"].isNotNull()
    )
    entry_hashes = transform(valid_entries, lambda entry: xxhash64(entry))
    sizes = (
        filter_named_records(filter_resource_records(records, VIRTUAL_MACHINES))
        .filter(col("family") != NULL_MARKER)
        .groupBy("name", "family", raw_json)
        .agg(F.max("record_id").alias("record_id"))
        .groupBy("name")
        .agg(
            F.max(
                when(is_array(raw_json), struct("record_id", "family", raw_json))
            ).alias("newest")
        )
        .select("name", "newest.*")
    )
    token_sets = with_computed(sizes, tokens=array_distinct(entry_hashes)).filter(
        "array_size(tokens) > 0"
    )
    matches = find_most_similar(
        token_sets.selectExpr("name AS id", "family AS label", "tokens"),
        MIN_SIMILARITY,
        SIMILARITY_TOLERANCE,
        SIMILARITY_RECALL,
    )
    return matches.toDF("name", "similar_name", "similarity")


def similar_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each VM size's most similar size in another family, comparing all capabilities."""
    return find_similar_sizes(read_input(spark, data_dir, SKU_RECORDS))
