"""Collaborative filtering recommendations of items that a loyalty card has not yet purchased."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from millrace import storage
from millrace.commands import command
from millrace.operators.ranking import number_rows, top
from millrace.operators.training import num_training_tasks
from millrace.plans.invoices.payloads import CARD, ITEMS, current_invoices, sale_date
from millrace.plans.sales.forecasts import get_last_week_start
from millrace.session import get_shuffle_partitions
from millrace.sources.files import read_table

ALS_RANK = 32
# Each task scores one block of cards against one shard of items, about 8 MB of factors each.
CARDS_PER_BLOCK = ITEMS_PER_SHARD = 65_536
_MAX_SCORES_PER_MATMUL = 4_000_000
_RECOMMENDATION_SCHEMA = pa.schema(
    {"user": pa.int32(), "item": pa.int32(), "score": pa.float32()}
)


def recommend_items(
    messages: DataFrame,
    before_day: int,
    per_card: int = 5,
    items_per_shard: int = ITEMS_PER_SHARD,
) -> DataFrame:
    """Rank the top unpurchased items for each card, training on purchases dated before ``before_day``.

    The card-item matrix is factorised with implicit-feedback ALS (Hu, Koren and Volinsky, 2008). User factor blocks are
    then cogrouped with item factor shards and multiplied on the executors to select each user's top items per shard.
    """
    item_code_path = f"{ITEMS}.ItemCode"
    invoices = current_invoices(messages, CARD, "CreatedTime", item_code_path).where(
        F.unix_date(sale_date()) < before_day
    )
    purchases, purchase_count = storage.stage_with_count(
        invoices.select(CARD, F.explode(item_code_path).alias("ItemCode"))
        .dropna()
        .distinct()
    )
    if not purchase_count:
        return purchases.select(CARD, F.lit(1).alias("rank"), "ItemCode")

    raw_ids = purchases.select(
        F.posexplode(F.array(CARD, "ItemCode")).alias("is_item", "name")
    ).distinct()
    id_mapping, id_counts = storage.stage_with_metrics(
        number_rows(raw_ids, ["is_item"], "name", "number"),
        items=F.sum("is_item"),
        cards=F.expr("sum(1 - is_item)"),
    )
    cards = id_mapping.where("is_item = 0").drop("is_item").toDF(CARD, "user")
    items = id_mapping.where("is_item = 1").drop("is_item").toDF("ItemCode", "item")
    interactions = storage.stage(
        purchases.join(cards, CARD).join(items, "ItemCode").select("user", "item")
    )
    user_factors, item_factors = _fit_als_factors(
        interactions.withColumn("rating", F.lit(1.0)), purchase_count
    )

    num_blocks = max(
        math.ceil(id_counts["cards"] / CARDS_PER_BLOCK),
        get_shuffle_partitions(messages.sparkSession),
    )
    num_shards = math.ceil(id_counts["items"] / items_per_shard)
    block_id = (F.col("user") % num_blocks).cast("int")
    shard_id = (F.col("item") % num_shards).cast("int")
    purchased = interactions.groupBy("user", shard_id.alias("shard")).agg(
        F.collect_list("item").alias("owned")
    )
    user_blocks = user_factors.withColumns(
        {"block": block_id, "shard": _explode_range(num_shards)}
    ).join(purchased, ["user", "shard"], "left")
    item_shards = item_factors.withColumns(
        {"block": _explode_range(num_blocks), "shard": shard_id}
    )
    cogrouped = user_blocks.groupBy("block", "shard").cogroup(
        item_shards.groupBy("block", "shard")
    )
    candidates = cogrouped.applyInArrow(
        lambda block, shard: _get_top_unpurchased_items(block, shard, per_card),
        from_arrow_schema(_RECOMMENDATION_SCHEMA),
    )
    recommendations = top(candidates, ["user"], [F.desc("score"), "item"], per_card)
    return (
        recommendations.join(cards, "user")
        .join(items, "item")
        .select(CARD, "rank", "ItemCode")
    )


def _fit_als_factors(
    ratings: DataFrame, rating_count: int
) -> tuple[DataFrame, DataFrame]:
    """Fit ALS and return the user and item factors, staged so that losing an executor doesn't trigger retraining."""
    als = ALS(
        rank=ALS_RANK,
        maxIter=5,
        implicitPrefs=True,
        alpha=8.0,
        regParam=0.8,
        seed=7,
        checkpointInterval=3,
    )
    model = als.setNumBlocks(
        min(
            num_training_tasks(rating_count),
            get_shuffle_partitions(ratings.sparkSession),
        )
    ).fit(ratings)
    return (
        storage.stage(model.userFactors.withColumnRenamed("id", "user")),
        storage.stage(model.itemFactors.withColumnRenamed("id", "item")),
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _to_factor_matrix(factors: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.asarray(pc.list_flatten(factors["features"])).reshape(-1, ALS_RANK)


def _get_top_unpurchased_items(
    user_block: pa.Table, item_shard: pa.Table, per_card: int
) -> pa.Table:
    """Return each user's top-scoring items in one shard, excluding the purchased items listed in ``owned``."""
    item_shard = item_shard.sort_by("item")
    results = [_RECOMMENDATION_SCHEMA.empty_table()]
    item_ids = item_shard["item"].to_numpy()
    item_factors = _to_factor_matrix(item_shard)
    for users in filter(
        len, user_block.to_batches(max(1, _MAX_SCORES_PER_MATMUL // len(item_ids)))
    ):
        row_indices = np.arange(len(users))
        purchased = users["owned"]
        scores = _to_factor_matrix(users) @ item_factors.T
        scores[
            np.repeat(row_indices, purchased.value_lengths().fill_null(0)),
            item_ids.searchsorted(purchased.flatten()),
        ] = -np.inf
        for _ in range(per_card):
            top_indices = scores.argmax(axis=1)
            candidates = {
                "user": users["user"],
                "item": item_ids[top_indices],
                "score": scores[row_indices, top_indices],
            }
            results.append(pa.table(candidates).filter(candidates["score"] > -np.inf))
            scores[row_indices, top_indices] = -np.inf
    return pa.concat_tables(results)


@command
def item_recommendations(
    spark: SparkSession, data_dir: str, per_card: int = 5
) -> DataFrame:
    """Recommend items for each loyalty card, holding out the last week for evaluation."""
    messages = read_table(spark, data_dir, "invoice_messages")
    return recommend_items(messages, get_last_week_start(messages), per_card)
