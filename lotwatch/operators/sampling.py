"""Deterministic random sampling with exact sample sizes.

Randomness comes from a seeded hash of each row's unique key, so samples are independent of row order
and partitioning, and are reproducible across task retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.operators.frames import union_all
from lotwatch.operators.ordering import with_running_totals, with_rank
from lotwatch.session import materialize

SEED = 42


def random_sort_key(key: str, salt: str, seed: int) -> Column:
    """Return a pseudorandom 64-bit value per key. Different salts give independent orderings."""
    return F.xxhash64(F.lit(salt), F.lit(seed), key)


def downsample_negatives(
    df: DataFrame, key: str, label: str, ratio: int = 10, seed: int = SEED
) -> DataFrame:
    """Add ``in_sample``, flagging all positives and ``ratio`` times as many negatives (or all, if fewer exist)."""
    is_positive = (F.col(label) == 1).cast("int")
    randomized = df.withColumns(
        {
            "draw": random_sort_key(key, "downsample", seed),
            "positive": is_positive,
            "negative": 1 - is_positive,
        }
    )
    running_counts = with_running_totals(
        randomized, [], ["draw", key], ["positive", "negative"]
    )
    within_quota = F.col("running_negative") <= F.col("total_positive") * ratio
    return running_counts.select(
        *df.columns, ((F.col("positive") == 1) | within_quota).alias("in_sample")
    )


def assign_stratified_folds(
    df: DataFrame, key: str, label: str, k: int = 3, seed: int = SEED
) -> DataFrame:
    """Add a ``fold`` from 0 to ``k - 1``. For each label, fold sizes differ by at most one."""
    randomized = df.withColumn("draw", random_sort_key(key, "folds", seed))
    ranked = with_rank(randomized, "turn", [label, "draw", key])
    return ranked.select(
        *df.columns, ((F.col("turn") - 1) % k).cast("int").alias("fold")
    )


def head_middle_tail_sample(
    df: DataFrame,
    key: str,
    score: str,
    head_size: int = 15,
    middle_size: int = 10,
    tail_size: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Return the highest- and lowest-scoring rows, plus a random sample of the rest.

    On ties, the smaller key ranks higher. Adds ``pick``: ``top``, ``middle`` or ``bottom``, or ``all``
    if there are fewer rows than requested. ``df`` is read three times.
    """
    sample_size = head_size + middle_size + tail_size
    descending_order = [F.desc(score), F.asc(key)]
    ascending_order = [F.asc(score), F.desc(key)]
    random_order = [random_sort_key(key, "middle", seed), key]

    # Take `sample_size` random rows so that enough remain after excluding the top and bottom rows.
    candidate_dfs = [
        df.orderBy(*descending_order).limit(head_size),
        df.orderBy(*ascending_order).limit(tail_size),
        df.orderBy(*random_order).limit(sample_size),
    ]
    candidates = materialize(union_all(candidate_dfs).dropDuplicates([key]))

    sample_group = (
        F.when(F.count("*").over(Window.partitionBy()) < sample_size, "all")
        .when(
            F.row_number().over(Window.orderBy(*descending_order)) <= head_size, "top"
        )
        .when(
            F.row_number().over(Window.orderBy(*ascending_order)) <= tail_size, "bottom"
        )
        .otherwise("middle")
    )
    return (
        candidates.withColumn("pick", sample_group)
        .withColumn(
            "_turn",
            F.row_number().over(Window.partitionBy("pick").orderBy(*random_order)),
        )
        .filter((F.col("pick") != "middle") | (F.col("_turn") <= middle_size))
        .drop("_turn")
    )
