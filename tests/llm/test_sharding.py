import random
from zlib import crc32

import pyarrow.parquet as pq
from pyspark.sql.functions import col, expr, lit

from tests.llm.corpus import collect_by_id
from wikiops.llm.jobs import shard_manifest
from wikiops.llm.sharding import assign_shards, write_shards


def create_grid_df(spark, partitions=3):
    return spark.range(0, 256, 1, partitions).selectExpr(
        "id AS doc_id", "id % 16 x", "id DIV 16 y"
    )


def test_sample_shards_are_balanced_and_contiguously_numbered(
    spark, sample, sample_texts
):
    manifest = shard_manifest(spark, sample).toPandas()
    encoded_texts = [sample_texts[doc_id].encode() for doc_id in manifest.doc_id]
    assert sorted(manifest.doc_id) == sorted(sample_texts)
    assert manifest["size"].tolist() == [len(text) + 8 for text in encoded_texts]
    assert manifest.text_crc32.tolist() == list(map(crc32, encoded_texts))
    shard_sizes = manifest.groupby("shard")["size"].sum()
    assert shard_sizes.index.tolist() == list(range(24))
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= manifest["size"].max()
    for _, shard in manifest.sort_values("doc_id").groupby("shard"):
        assert shard.slot.tolist() == list(range(len(shard)))
    for _, duplicates in manifest.groupby("text_crc32"):
        assert (
            duplicates.shard.nunique() == 1
            or duplicates["size"].sum() > shard_sizes.mean()
        )


def test_target_bytes_splits_grid_into_one_file_per_quadrant(spark, tmp_path):
    sharded_df = assign_shards(
        create_grid_df(spark), lit(10), ["x", "y"], col("doc_id"), target_bytes=700
    )
    quadrants = (
        sharded_df.groupBy("shard", expr("x DIV 8"), expr("y DIV 8")).count().collect()
    )
    assert sorted(quadrants) == [
        (0, 0, 0, 64),
        (1, 1, 0, 64),
        (2, 0, 1, 64),
        (3, 1, 1, 64),
    ]
    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    assert [pq.read_table(file)["slot"].to_pylist() for file in files] == [
        list(range(64))
    ] * 4


def test_splits_at_size_weighted_median(spark):
    size = expr("if(x < 4, 3, 1)")
    sharded_df = assign_shards(
        create_grid_df(spark), size, ["x"], col("doc_id"), shards=2
    )
    assert sharded_df.where("shard != int(x >= 4)").count() == 0


def test_identical_rows_are_distributed_evenly(spark):
    duplicates_df = spark.range(300).selectExpr(
        "1L AS doc_id", "double('nan') AS x", "'en' AS lang"
    )
    sharded_df = assign_shards(
        duplicates_df, lit(5), ["x", "lang"], lit("one text"), shards=3
    )
    assert sorted(sharded_df.select("shard", "slot").collect()) == [
        divmod(n, 100) for n in range(300)
    ]


def test_shard_assignments_are_independent_of_input_partitioning(spark):
    def get_assignments(partitions):
        sharded_df = assign_shards(
            create_grid_df(spark, partitions), col("x"), [], col("doc_id"), shards=3
        )
        return collect_by_id(sharded_df, "shard", "slot")

    assert get_assignments(1) == get_assignments(7)


def reference_kd_tree(points, first_shard, num_shards):
    """Assign points to shards by recursively splitting along the widest dimension.

    Each split gives half the shards (rounded down) their proportional share of the total weight.
    """
    if num_shards == 1:
        return {doc_id: first_shard for doc_id, _, _ in points}
    axis_values = zip(*(coords for _, _, coords in points))
    _, axis = max(
        (max(values) - min(values), axis) for axis, values in enumerate(axis_values)
    )
    sorted_points = sorted(points, key=lambda point: point[2][axis])
    left_shards = num_shards // 2
    remaining_weight = sum(weight for _, weight, _ in points) / num_shards * left_shards
    split_index = 0
    while remaining_weight >= sorted_points[split_index][1] / 2:
        remaining_weight = remaining_weight - sorted_points[split_index][1]
        split_index = split_index + 1
    left_assignments = reference_kd_tree(
        sorted_points[:split_index], first_shard, left_shards
    )
    return left_assignments | reference_kd_tree(
        sorted_points[split_index:], first_shard + left_shards, num_shards - left_shards
    )


def test_shard_assignments_match_reference_kd_tree(spark):
    rng, max_coord = random.Random(2), 2**20 - 1
    xs, ys = (
        rng.sample([0, max_coord, *rng.sample(range(max_coord), 298)], 300)
        for _ in "xy"
    )
    points = [
        (doc_id, rng.randint(1, 50), coords)
        for doc_id, coords in enumerate(zip(xs, ys))
    ]
    rows = [(doc_id, size, *coords) for doc_id, size, coords in points]
    df = spark.createDataFrame(rows, "doc_id int, size int, x int, y int")
    sharded_df = assign_shards(df, col("size"), ["x", "y"], col("doc_id"), shards=7)
    assert collect_by_id(sharded_df, "shard") == reference_kd_tree(points, 0, 7)


def test_balances_shards_and_splits_only_oversized_groups(spark):
    group_sizes = [100, 95, 90, 60, 45, 30, 20, 120]
    texts = [group for group, size in enumerate(group_sizes) for _ in range(size)] + [
        *range(100, 140)
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text int")

    sharded_pdf = assign_shards(
        df, lit(1), ["doc_id"], col("text"), shards=6
    ).toPandas()

    assert sharded_pdf.groupby("shard").size().between(99, 101).all()
    shards_per_group = sharded_pdf.groupby("text").shard.nunique()
    assert shards_per_group[shards_per_group > 1].index.tolist() == [
        group_sizes.index(120)
    ]
