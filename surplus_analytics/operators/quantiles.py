"""Exact quantiles of numeric columns in two scans, without holding their values in one place.

The first scan sketches all columns together. The sketch gives two values close around each wanted
rank. The second scan counts every value between such a pair by itself, and all others only by the
gap they fall into. The running total of these counts tells which value has the rank. Should the
sketch have missed a rank, the gap that holds it is counted out in one more scan.

Quartiles interpolate linearly between the order statistics around ``(n - 1) * p``, as data frame
libraries do.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The sketch's rank error is one in this many rows; a pair of values spans four times that.
ACCURACY = 10_000

Bracket = tuple[float, float]


def _merged(brackets: list[Bracket]) -> list[Bracket]:
    """Brackets in order, those that touch made one."""
    found: list[Bracket] = []
    for low, high in sorted(brackets):
        if found and low <= found[-1][1]:
            low, high = found[-1][0], max(high, found[-1][1])
            found.pop()
        found.append((low, high))
    return found


def _values_at(df: DataFrame, brackets: dict[str, list[Bracket]], ranks: dict[str, set[int]]) -> dict[str, dict]:
    """{column: {rank: (value, gap)}}, value being None for ranks in no bracket.

    Gap n lies below bracket n, and the last one above all. One scan for all columns.
    """
    places = []
    for n, (c, own) in enumerate(brackets.items()):
        value, place = F.col(c).cast("double"), F
        for k, (low, high) in enumerate(own):
            place = place.when(value < low, F.struct(F.lit(2 * k).alias("part"), F.lit(None).cast("double").alias("value")))
            place = place.when(value <= high, F.struct(F.lit(2 * k + 1).alias("part"), value.alias("value")))
        rest = F.struct(F.lit(2 * len(own)).alias("part"), F.lit(None).cast("double").alias("value"))
        places.append(F.when(value.isNotNull(), F.struct(F.lit(n).alias("column"), place.otherwise(rest).alias("at"))))
    counts = df.select(F.explode(F.array(*places)).alias("x")).where("x is not null").groupBy(
        "x.column", "x.at.part", "x.at.value").agg(F.count(F.lit(1)).alias("rows"))
    counted = counts.withColumn("after", F.sum("rows").over(Window.partitionBy("column").orderBy("part", "value")))
    wanted = F.create_map(*[x for n, c in enumerate(brackets) for x in (F.lit(n), F.array(*map(F.lit, sorted(ranks[c]))))])
    here = F.filter(wanted[F.col("column")], lambda r: (r < F.col("after")) & (r >= F.col("after") - F.col("rows")))
    names = list(brackets)
    found: dict[str, dict] = {c: {} for c in names}
    for r in counted.select("column", "part", "value", F.explode(here).alias("rank")).collect():
        found[names[r.column]][r["rank"]] = r.value, r.part // 2
    return found


def exact_quantiles(
    df: DataFrame, columns: list[str], probs: tuple[float, ...] = (0.25, 0.5, 0.75)
) -> dict[str, list[float | None]]:
    """Quantiles of each numeric column by linear interpolation between order statistics.

    Returns ``{column: [value per prob]}``; a column without values gives ``None`` for each.
    """
    if not columns:
        return {}
    around = [min(1.0, max(0.0, p + side * 2 / ACCURACY)) for p in probs for side in (-1, 1)]
    value = {c: F.col(c).cast("double") for c in columns}
    sketch = df.agg(*[x for c in columns for x in (
        F.count(c), F.min(value[c]), F.max(value[c]), F.percentile_approx(value[c], around, ACCURACY))]).first()
    rows, least, most, near = ({c: sketch[4 * n + k] for n, c in enumerate(columns)} for k in range(4))
    places = {c: [(rows[c] - 1) * p for p in probs] for c in columns if rows[c]}
    ranks = {c: {f(h) for h in own for f in (math.floor, math.ceil)} for c, own in places.items()}
    brackets = {c: _merged(list(zip(near[c][::2], near[c][1::2]))) for c in places}
    values: dict[str, dict[int, float]] = {c: {} for c in places}
    while brackets:
        missed: dict[str, list[Bracket]] = {}
        for c, found in _values_at(df, brackets, {c: ranks[c] - values[c].keys() for c in brackets}).items():
            edges = [least[c], *[x for b in brackets[c] for x in b], most[c]]
            for rank, (at, gap) in found.items():
                if at is None:
                    missed.setdefault(c, []).append((edges[2 * gap], edges[2 * gap + 1]))
                else:
                    values[c][rank] = at
        brackets = {c: _merged(own) for c, own in missed.items()}

    def at(c: str, h: float) -> float:
        low, high = (values[c][f(h)] for f in (math.floor, math.ceil))
        return low + (h - math.floor(h)) * (high - low)

    return {c: [at(c, h) for h in places[c]] if c in places else [None] * len(probs) for c in columns}
