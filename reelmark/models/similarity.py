"""Exact item-item nearest neighbours by cosine similarity over all users' likes.

A self-join of likes shuffles a quadratic number of pairs for a user who likes most of the
catalogue, so users are split as in a heavy-light join. Light users' likes are paired and counted.
Heavy users are encoded in a bitmask per movie, and the overlap of two masks is added to the pair's
count. Neighbours that share only heavy users are found by comparing masks within tasks, which emit
only each movie's top-k.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmark.datasets.ratings import get_distinct_likes
from reelmark.functions.logic import null_to_false
from reelmark.functions.numbers import rounded_sort_key
from reelmark.operators.ranking import top_k
from reelmark.runtime.scratch import Scratch
from reelmark.runtime.session import local_frame, with_task_sizing, compute_task_count

MIN_COMMON_USERS = 2
# These affect performance only, never the result. Heavy users beyond MASK_BITS count as light.
MASK_BITS = 1024
LIKES_PER_TILE = 256
POPULAR_FANS = 16_384
MOVIES_PER_BLOCK = 512
BLOCKS_PER_TASK = 64
# Pair rows are numerous but narrow, and the shuffle block count is quadratic in the task count.
_PAIR_TASK_SCALE = 5


def find_nearest_movies(
    facts: DataFrame,
    scratch: Scratch,
    top: int = 10,
    likes_per_tile: int = LIKES_PER_TILE,
    movies_per_block: int = MOVIES_PER_BLOCK,
) -> DataFrame:
    """Return each movie's ``top`` most similar movies among those with at least two common fans."""
    spark = facts.sparkSession
    activity = F.col("activity")
    fact_count = facts.count()
    with with_task_sizing(spark, fact_count):
        likes = scratch.stage(get_distinct_likes(facts))
        users = scratch.stage(
            likes.groupBy("user_id").agg(F.count("*").alias("activity"))
        )
    # A user is heavy if their pair count alone would exceed the total number of likes.
    heavy_users = users.where(activity**2 > 2 * likes.count())
    heavy_users = heavy_users.orderBy(F.desc("activity"), "user_id").take(MASK_BITS)
    user_bits = [
        (user.user_id, *divmod(index, 64)) for index, user in enumerate(heavy_users)
    ]
    user_bits = F.broadcast(
        local_frame(spark, user_bits, "user_id long, word int, bit int")
    )
    words = range(-(-len(heavy_users) // 64))
    mask = F.array(
        *(F.expr(f"bit_or(if(word = {word}, 1L << bit, 0))") for word in words)
    )
    movies = likes.join(user_bits, "user_id", "left").groupBy("item_id")
    movies = movies.agg(
        F.count("*").alias("fans"), mask.cast("array<bigint>").alias("mask")
    )
    with with_task_sizing(spark, fact_count):
        movies = scratch.stage(movies.where(F.col("fans") >= MIN_COMMON_USERS))

    light_likes = likes.join(user_bits, "user_id", "left_anti").join(users, "user_id")
    light_likes = light_likes.join(movies, "item_id")
    light_users = users.join(user_bits, "user_id", "left_anti")
    pair_count = light_users.agg(F.sum(activity * (activity + 1) / 2)).first()[0] or 0
    has_popular_pairs = movies.where(F.col("fans") > POPULAR_FANS).count() > 1
    # Each task holds both the partial and the final aggregate, so it gets half as many pairs.
    task_count = 2 * compute_task_count(spark, int(pair_count), _PAIR_TASK_SCALE)
    with with_task_sizing(spark, int(pair_count), _PAIR_TASK_SCALE):
        co_likes = _build_co_like_lists(light_likes, words, likes_per_tile)
        ranked = scratch.stage(
            _top_neighbours(
                _score_via_light_users(co_likes, task_count, has_popular_pairs), top
            )
        )
    if len(heavy_users) >= MIN_COMMON_USERS:
        movies = movies.where(
            _count_common_heavy_users(F.col("mask"), F.col("mask"), words)
            >= MIN_COMMON_USERS
        )
        candidates = scratch.stage(_prune_candidates(movies, top))
        block_counts = [
            df.count() // movies_per_block + 1 for df in (movies, candidates)
        ]
        # A movie's current k-th best similarity is a lower bound that prunes most pairs early.
        lower_bound = rounded_sort_key(F.col("similarity")).alias("floor")
        bounds = ranked.where(F.col("rank_no") == top).select("item_id", lower_bound)
        heavy_pairs = _score_via_heavy_users(
            movies.join(bounds, "item_id", "left"), candidates, words, *block_counts
        )
        # If both passes find a pair, take the max: the light-user pass has its full count.
        pairs = ranked.unionByName(_top_neighbours(heavy_pairs, top)).groupBy(
            "item_id", "similar_item_id"
        )
        ranked = _top_neighbours(
            pairs.agg(*(F.max(c).alias(c) for c in ("common_users", "similarity"))), top
        )
    return ranked.select(
        "item_id", "rank_no", "similar_item_id", "common_users", "similarity"
    )


def _top_neighbours(neighbours: DataFrame, top: int) -> DataFrame:
    order_by = [rounded_sort_key(F.col("similarity")).desc(), "similar_item_id"]
    return top_k(neighbours, ["item_id"], order_by, top)


def _build_co_like_lists(
    likes: DataFrame, words: range, likes_per_tile: int
) -> DataFrame:
    """For each like, list the more popular movies that the same user likes, breaking ties by id.

    Each pair is thus listed once, under its less popular movie. A user's likes are hashed into
    tiles that are processed independently, which spreads one user's work across tasks.
    """
    tile_count = F.ceil(F.col("activity") / likes_per_tile)
    tiled = likes.withColumn("tile", F.explode(F.sequence(F.lit(0), tile_count - 1)))
    sorted_likes = F.sort_array(F.collect_list(F.struct("fans", "item_id", "mask")))
    lists = tiled.repartition("user_id", "tile").groupBy("user_id", "tile")
    lists = lists.agg(sorted_likes.alias("liked"), F.max(tile_count).alias("tiles"))
    lists = lists.select("liked.item_id", "liked.fans", "liked.mask", "tile", "tiles")
    tail_len = F.size("item_id") - F.col("at") - 1
    items = lists.select("*", F.posexplode("item_id").alias("at", "own_id"))
    items = items.where(
        (F.pmod(F.xxhash64("own_id"), "tiles") == F.col("tile")) & (tail_len > 0)
    )

    def slice_tail(array_col: str) -> Column:
        return F.slice(array_col, F.col("at") + 2, tail_len)

    item_mask = F.get("mask", "at")
    heavy_fans = F.array_repeat(F.lit(0), tail_len)
    if words:
        heavy_fans = F.transform(
            slice_tail("mask"),
            lambda mask: _count_common_heavy_users(item_mask, mask, words),
        )
    return items.select(
        F.col("own_id").alias("item_id"),
        F.get("fans", "at").alias("fans"),
        slice_tail("item_id").alias("partner_ids"),
        slice_tail("fans").alias("partner_fans"),
        heavy_fans.alias("heavy_fans"),
    )


def _score_via_light_users(
    co_likes: DataFrame, task_count: int, has_popular_pairs: bool
) -> DataFrame:
    """Score the movie pairs that share at least one light user.

    Co-like lists are partitioned by movie, so pairs are exploded and counted without being shuffled.
    A popular movie has too many lists for one task, but its few distinct pairs are partially
    aggregated before a shuffle.
    """

    def count_pairs(lists: DataFrame) -> DataFrame:
        exploded = F.inline(F.arrays_zip("partner_ids", "partner_fans", "heavy_fans"))
        pairs = lists.select(F.struct("item_id", "fans").alias("a"), exploded)
        neighbour_cols = F.col("partner_ids").alias("item_id"), F.col(
            "partner_fans"
        ).alias("fans")
        pairs = pairs.withColumn("b", F.struct(*neighbour_cols))
        return pairs.groupBy(_pair_columns(F.col("heavy_fans"))).count()

    is_popular = F.col("fans") > POPULAR_FANS
    pairs = count_pairs(co_likes.where(~is_popular).repartition(task_count, "item_id"))
    if has_popular_pairs:
        pairs = pairs.union(count_pairs(co_likes.where(is_popular)))
    symmetric_ids = F.stack(
        F.lit(2), "item_id", "similar_item_id", "similar_item_id", "item_id"
    )
    return _score_pairs(pairs, F.col("count")).select(
        symmetric_ids.alias("item_id", "similar_item_id"), "common_users", "similarity"
    )


def _prune_candidates(movies: DataFrame, top: int) -> DataFrame:
    """Keep the movies that can rank as a neighbour through heavy users alone.

    Among movies with the same mask, fewer fans mean a higher cosine, with ties broken by id. A movie
    is pruned if ``top + 1`` others outrank it even after rounding. The extra one allows for the
    query movie being among them.
    """
    max_fans = movies.agg(F.max("fans")).first()[0] or 1
    candidates = top_k(movies, ["mask", "fans"], ["item_id"], top + 1)
    cutoff_fans = F.nth_value("fans", top + 1).over(
        Window.partitionBy("mask").orderBy("fans")
    )
    min_gap = (
        MIN_COMMON_USERS * (cutoff_fans**-0.5 - F.col("fans") ** -0.5) / max_fans**0.5
    )
    flagged = candidates.withColumn("is_beaten", null_to_false(min_gap > 2e-9))
    return flagged.where("NOT is_beaten").select(movies.columns)


def _score_via_heavy_users(
    queries: DataFrame,
    candidates: DataFrame,
    words: range,
    query_blocks: int,
    candidate_blocks: int,
) -> DataFrame:
    """Score movie pairs by heavy users alone. Only blocks of movies are shuffled, never pairs."""
    block_counts = {"a": query_blocks, "b": candidate_blocks}

    def to_blocks(movies: DataFrame, side: str, other_side: str) -> DataFrame:
        block_id = (
            F.pmod(F.xxhash64("item_id"), block_counts[side])
            .cast("int")
            .alias(f"{side}_block")
        )
        blocks = movies.groupBy(block_id).agg(F.collect_list(F.struct("*")).alias(side))
        other_block_id = F.explode(
            F.sequence(F.lit(0), F.lit(block_counts[other_side] - 1))
        )
        return blocks.withColumn(f"{other_side}_block", other_block_id)

    tiles = to_blocks(queries, "a", "b").join(
        to_blocks(candidates, "b", "a"), ["a_block", "b_block"]
    )
    task_count = query_blocks * (candidate_blocks // BLOCKS_PER_TASK + 1)
    tiles = tiles.repartition(
        task_count, "a_block", F.floor(F.col("b_block") / BLOCKS_PER_TASK)
    )
    pairs = tiles.select(F.explode("a").alias("a"), "b").select(
        "a", F.explode("b").alias("b")
    )
    heavy_fans = _count_common_heavy_users(F.col("a.mask"), F.col("b.mask"), words)
    pairs = pairs.where("a.item_id != b.item_id").select(
        *_pair_columns(heavy_fans), "a.floor"
    )
    scored = _score_pairs(pairs, F.lit(0), "floor")
    return scored.where(
        ~null_to_false(rounded_sort_key(F.col("similarity")) < F.col("floor"))
    ).drop("floor")


def _count_common_heavy_users(mask: Column, other_mask: Column, words: range) -> Column:
    return sum(F.bit_count(mask[word].bitwiseAND(other_mask[word])) for word in words)


def _pair_columns(heavy_fans: Column) -> list[Column]:
    return [
        F.col("a.item_id").alias("item_id"),
        F.col("b.item_id").alias("similar_item_id"),
        (F.col("a.fans").cast("double") * F.col("b.fans")).alias("fan_product"),
        heavy_fans.alias("heavy_fans"),
    ]


def _score_pairs(pairs: DataFrame, light_fans: Column, *extra_cols: str) -> DataFrame:
    common_users = (F.col("heavy_fans") + light_fans).cast("bigint")
    return pairs.where(common_users >= MIN_COMMON_USERS).select(
        "item_id",
        "similar_item_id",
        common_users.alias("common_users"),
        (common_users / F.sqrt("fan_product")).alias("similarity"),
        *extra_cols,
    )
