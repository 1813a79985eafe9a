"""Mixing documents to target weights over a tree, with DataFrame functions only.

Documents belong to the leaves of a domain - language - source tree. The
token budget flows from the root to the leaves by the weights among
siblings. No leaf gives more than ``max_epochs`` passes over its tokens;
what it can't give goes to its siblings, and only what all siblings
together can't give reaches the branches further up.

A leaf's documents have a seeded random order that is new in every
epoch. Whole epochs take every document; the last one takes the beginning
of its order that fits the leaf's budget. Running totals go through
slices of the order, so that a leaf with a large share of all documents
is never sorted by one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from weekcast.llm.stored import stored

LEVELS = ("domain", "lang", "source")
SLICE_DOCS = 10_000  # documents in one slice of a leaf's order, on average


def token_count(text: Column) -> Column:
    """Words between white space; 0 for a NULL text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def share_budget(children: DataFrame, parent: list[str], key: str) -> DataFrame:
    """Split each parent's ``budget`` among its children, as far as their ``capacity`` allows.

    Children get ``level * weight`` but at most their capacity, with the
    one level at which the budget is used up. Sorted by the level at which
    a child is full, that level is the highest of the candidates that each
    child gives with all before it full. Adds the column ``share``.
    """
    order = Window.partitionBy(*parent).orderBy(F.try_divide("capacity", "weight").asc_nulls_last(), key)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = F.try_divide(F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0)), F.sum("weight").over(after))
    rows = children.withColumn("level", level).withColumn("level", F.max("level").over(Window.partitionBy(*parent)))
    return rows.withColumn("share", F.coalesce(F.least(F.col("capacity"), F.col("level") * F.col("weight")), F.lit(0.0))).drop("level")


def _weight(weights: dict[str, dict[str, float]], level: str) -> Column:
    """Weight of the row's name at ``level``; 1 for a name without one."""
    if not weights.get(level):
        return F.lit(1.0)
    known = F.create_map(*[F.lit(x) for name, weight in weights[level].items() for x in (name, float(weight))])
    return F.coalesce(F.get(F.map_values(F.map_filter(known, lambda k, _: k.eqNullSafe(F.col(level)))), F.lit(0)), F.lit(1.0))


def leaf_budgets(leaves: DataFrame, weights: dict[str, dict[str, float]], budget: float, max_epochs: float) -> DataFrame:
    """Tokens to take from every leaf.

    ``leaves`` has the tree's levels and ``tokens``; ``weights`` gives the
    weights among siblings by level and name. Names without a weight count
    1 (0 excludes one). Adds ``share``, in tokens.
    """
    excluded = reduce(lambda x, y: x | y, [_weight(weights, level) <= 0 for level in LEVELS])
    capacity = F.when(excluded, 0.0).otherwise(F.col("tokens") * F.lit(float(max_epochs)))
    tree = leaves.withColumn("capacity", capacity).withColumn("share", F.lit(float(budget))).withColumn("root", F.lit(0))
    for depth, level in enumerate(LEVELS):
        parent, node = ["root", *LEVELS[:depth]], ["root", *LEVELS[:depth + 1]]
        children = tree.groupBy(*node).agg(F.sum("capacity").alias("capacity"), F.first("share").alias("budget")).withColumn("weight", _weight(weights, level))
        shares = share_budget(children, parent, level).select(*[F.col(c).alias(f"_{c}") for c in node], F.col("share").alias("_share"))
        match = reduce(lambda x, y: x & y, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in node])
        tree = tree.join(shares, match).select(*leaves.columns, "capacity", "root", F.col("_share").alias("share"))
    return tree.drop("capacity", "root")


def mix_sources(docs: DataFrame, domain: Column, weights: dict[str, dict[str, float]], part: float = 0.5, max_epochs: float = 4.0, seed: int = 0) -> DataFrame:
    """Choose documents so that their tokens follow the target weights.

    Reads ``doc_id``, ``text``, ``lang`` and ``source``; ``domain`` is an
    expression over the documents. The budget is ``part`` of all tokens.
    Returns one row for every document and epoch that takes it: ``doc_id``,
    ``domain``, ``lang``, ``source``, ``n_tokens`` and ``epoch`` (from 1).
    A NULL domain, language or source is a name of its own. Documents
    without a token are never taken, nor is one that would exceed its
    leaf's budget; equal rows are taken together.
    """
    rows = docs.select("doc_id", F.coalesce(domain, F.lit("other")).alias("domain"), "lang", "source", token_count(F.col("text")).alias("n_tokens"))
    rows = stored(rows.where("n_tokens > 0"), "mix_tokens")
    leaves = rows.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("tokens"), F.count(F.lit(1)).alias("docs"))
    leaves = stored(leaves, "mix_leaves")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    budgets = leaf_budgets(leaves, weights, part * total, max_epochs)
    budgets = budgets.withColumn("whole", F.floor(F.try_divide("share", F.col("tokens")) + F.lit(1e-9)).cast("int"))
    budgets = stored(budgets.withColumn("rest", F.greatest(F.col("share") - F.col("whole") * F.col("tokens"), F.lit(0.0))), "mix_budgets")
    leaf = budgets.select(*[F.col(c).alias(f"_{c}") for c in LEVELS], F.xxhash64(*LEVELS).alias("leaf"), "docs", "whole", "rest")
    match = reduce(lambda x, y: x & y, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in LEVELS])
    rows = rows.join(leaf, match).drop(*[f"_{c}" for c in LEVELS])

    # the last, partial epoch: 52 random bits order a leaf, its slices are ranges of them
    rank = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed), F.col("whole")), 12)
    rows = rows.withColumn("rank", rank).withColumn("slice", F.floor(F.col("rank") * F.ceil(F.col("docs") / SLICE_DOCS) / F.lit(float(2**52))))
    slices = rows.groupBy("leaf", "slice").agg(F.sum("n_tokens").alias("in_slice"))
    running = F.sum("in_slice").over(Window.partitionBy("leaf").orderBy("slice")) - F.col("in_slice")
    slices = slices.select(F.col("leaf").alias("_leaf"), F.col("slice").alias("_slice"), running.alias("before"), "in_slice")
    rows = rows.join(slices, (F.col("leaf") == F.col("_leaf")) & (F.col("slice") == F.col("_slice"))).drop("_leaf", "_slice")
    ends = F.col("before") + F.col("in_slice")
    inside = rows.where((ends > F.col("rest")) & (F.col("before") < F.col("rest")))  # one slice a leaf at most
    upto = F.sum("n_tokens").over(Window.partitionBy("leaf", "slice").orderBy("rank", "doc_id").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    last = rows.where(ends <= F.col("rest")).drop("before", "in_slice").union(inside.withColumn("upto", F.col("before") + upto).where(F.col("upto") <= F.col("rest")).drop("before", "in_slice", "upto"))
    out = ["doc_id", *LEVELS, "n_tokens"]
    full = rows.where("whole > 0").select(*out, F.explode(F.sequence(F.lit(1), F.col("whole"))).alias("epoch"))
    return full.union(last.select(*out, (F.col("whole") + 1).alias("epoch")))
