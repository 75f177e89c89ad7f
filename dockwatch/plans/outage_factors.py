"""What makes a station run empty: the effect of each factor on the odds, all others equal.

A logistic regression on four factors. Rows with equal levels are alike to it, so
Spark counts the rows of every combination of levels, of which there are at most
24 x 7 x 4 x 2, and the model is fitted to these counts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.functions.time import utc_hour, weekday_index
from dockwatch.plans.observations import open_only
from dockwatch.session import sized_broadcast

FACTORS = ("hour", "weekday", "capacity", "elevated")
#: Largest capacity of each class but the last.
CAPACITY_CLASSES = (23, 30, 40)
RESULT = "factor STRING, level STRING, rows BIGINT, empty_rows BIGINT, odds_factor DOUBLE"


def factor_counts(polls: DataFrame, elevated: DataFrame) -> DataFrame:
    """Open rows and empty ones for every combination of levels that occurs."""
    high = sized_broadcast(elevated.select("number").distinct().withColumn("high", F.lit(1)))
    rows = open_only(polls).where("available_bikes IS NOT NULL AND bike_stands IS NOT NULL").join(high, "number", "left")
    capacity = sum((F.when(F.col("bike_stands") > top, 1).otherwise(0) for top in CAPACITY_CLASSES), F.lit(1))
    levels = (utc_hour("download_date"), weekday_index(F.timestamp_seconds("download_date")), capacity, F.coalesce("high", F.lit(0)))
    return rows.groupBy(*[level.cast("string").alias(name) for name, level in zip(FACTORS, levels)]).agg(
        F.count("*").alias("rows"), F.count_if(F.col("available_bikes") == 0).alias("empty_rows"))


def fit_effects(design: np.ndarray, rows: np.ndarray, empty: np.ndarray, penalty: float) -> np.ndarray:
    """Base and effects with the least mean negative log-likelihood plus ``penalty`` times the effects' squares."""
    weight, share = rows / rows.sum(), empty / rows.sum()
    ridge = np.full(design.shape[1], 2 * penalty)
    ridge[0] = 0  # the base is free

    def loss(effects):
        odds = design @ effects
        return weight @ np.logaddexp(0, odds) - share @ odds + ridge @ effects**2 / 2

    effects = np.zeros(design.shape[1])
    effects[0] = np.log(empty.sum() / (rows.sum() - empty.sum()))
    for _ in range(100):
        chance = 1 / (1 + np.exp(-(design @ effects)))
        slope = design.T @ (weight * chance - share) + ridge * effects
        if np.abs(slope).max() < 1e-12:
            break
        step = np.linalg.solve((design.T * (weight * chance * (1 - chance))) @ design + np.diag(ridge), slope)
        size = 1.0
        while size > 1e-6 and loss(effects - size * step) > loss(effects):
            size /= 2
        effects = effects - size * step
    return effects


def factor_odds(polls: DataFrame, elevated: DataFrame, penalty: float = 1e-4) -> DataFrame:
    """For each level of each factor its rows, its empty rows, and by how much it multiplies the odds of being empty.

    There is no result when all rows are empty or none is.
    """
    counts = factor_counts(polls, elevated).toPandas()
    rows, empty = counts["rows"].to_numpy(float), counts["empty_rows"].to_numpy(float)
    found = []
    if 0 < empty.sum() < rows.sum():
        levels = [(factor, level) for factor in FACTORS for level in sorted(counts[factor].unique(), key=int)]
        design = np.column_stack([np.ones(len(counts)), *[(counts[f] == level).to_numpy(float) for f, level in levels]])
        effects = fit_effects(design, rows, empty, penalty)
        found = [(f, level, int(rows @ design[:, i]), int(empty @ design[:, i]), float(np.exp(effects[i])))
                 for i, (f, level) in enumerate(levels, 1)]
    return polls.sparkSession.createDataFrame(found, RESULT)
