"""How document filters overlap: what each would remove at every place of every order.

Documents that fail the same filters behave alike in every order, so the corpus is first reduced to one
weighted row for each part and pattern of failures. The min-plus product of those patterns with the
filters' positions in each order is the step that removes each pattern. All counts are weights scattered
by that step, so no order ever touches a document.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_if,
    expr,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from batchgate.functions.sql import quote
from batchgate.llm.frames import column, checkpoint_table, utf8_bytes
from batchgate.llm.joins import unbounded_side

COUNTS = ("kept", "removed", "redundant", "unique_fails")
HEURISTICS = ("too_short", "repetitive", "shouting", "has_symbols", "is_copy")


def audit_filters(
    docs: DataFrame,
    filters: Mapping[str, Column],
    *,
    part: Column,
    losses: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One row for each ``part``, ``filter_order`` and ``step`` from 1, zeros included.

    ``filters`` maps a one-character name to the condition under which a document fails. An order spells the
    names as they are applied, so n filters give n * n! rows for each part. Of the part's documents:

    kept: are left after the step.
    removed: go at the step.
    redundant: fail the step's filter, but went earlier.
    unique_fails: fail the step's filter and no other.
    each name in ``losses``: go at the step and meet that condition.
    shapley: the filter's ``removed``, summed over all orders; its Shapley value times n!.

    A null condition is false, and a null part is the empty string. Repeated rows count each time. An empty
    table has no parts and gives no rows. Only the given expressions are read, so no other column can clash.
    """
    losses = dict(losses or {})
    if not filters or any(len(name) != 1 for name in filters):
        raise ValueError("Filters need names of one character")
    pattern = sum(
        when(fails, 1 << bit).otherwise(0) for bit, fails in enumerate(filters.values())
    )
    patterns = docs.groupBy(
        coalesce(part.cast("string"), lit("")).alias("part"), pattern.alias("pattern")
    ).agg(array(count("*"), *map(count_if, losses.values())).alias("weights"))
    names, loss_names = list(filters), list(losses)
    counts = ", ".join(f"{quote(name)} long" for name in (*COUNTS, *losses, "shapley"))
    return patterns.groupBy("part").applyInArrow(
        lambda of_part: _audit_part(of_part, names, loss_names),
        f"part string, filter_order string, step int, {counts}",
    )


def flag_heuristic_failures(
    docs: DataFrame,
    carry: Sequence[str] = (),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Each row's id, the columns in ``carry``, and whether its whole text fails five common filters.

    too_short: it has under 50 words, which are parted by ASCII white space.
    repetitive: under 65% of its words are distinct, case counting.
    shouting: over 5% of its code points are A to Z.
    has_symbols: it holds any of ``#$%&*|``.
    is_copy: a row with a smaller id has the same text, by SHA-256.

    Null text is empty. Rows that tie for a text's smallest id are no copies, nor are rows without an id.
    Texts of any length are read once and never shuffled. An empty table stays empty. The five columns
    replace carried ones of the same name.
    """
    carried = [
        name for name in dict.fromkeys([id_col, *carry]) if name not in HEURISTICS
    ]
    rows = docs.select(
        struct(*map(column, carried)).alias("row"),
        column(id_col).alias("id"),
        coalesce(column(text_col), lit("")).alias("text"),
    )
    # A generator keeps the words from being extracted again for each use.
    words = rows.selectExpr(
        "*",
        r"explode(array(regexp_extract_all(text, '[^\\x20\\x09-\\x0D]+', 0))) AS words",
    )
    flags = words.select(
        "row",
        "id",
        unhex(sha2(utf8_bytes("text"), 256)).alias("digest"),
        expr("size(words) < 50 AS too_short"),
        expr("100L * size(array_distinct(words)) < 65L * size(words) AS repetitive"),
        expr("100L * regexp_count(text, '[A-Z]') > 5L * length(text) AS shouting"),
        expr("text RLIKE '[#$%&*|]' AS has_symbols"),
    )
    flags = checkpoint_table(flags, "filter-flags")
    firsts = flags.groupBy("digest").agg(
        F.min("id").alias("id"), lit(True).alias("is_first")
    )
    # The id is part of the key, so the copies of one text are spread over all tasks.
    dated = flags.join(unbounded_side(firsts), ["digest", "id"], "left")
    return dated.selectExpr(
        "row.*", *HEURISTICS[:-1], "id IS NOT NULL AND is_first IS NULL AS is_copy"
    )


def compute_removal_steps(fails: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """For each order and pattern the step, from 0, that removes it; the number of filters if none does.

    ``fails`` is patterns by filters and ``positions`` orders by filters. A filter that is passed costs more
    than any position, so the least sum is the position of the first that is failed.
    """
    n_filters = fails.shape[1]
    costs = np.where(fails, 0, n_filters)
    steps = np.full((len(positions), len(fails)), n_filters)
    for position, cost in zip(positions.T, costs.T):
        np.minimum(steps, position[:, None] + cost, out=steps)
    return steps


def _audit_part(patterns: pa.Table, names: list[str], losses: list[str]) -> pa.Table:
    n_filters = len(names)
    orders = np.array(list(itertools.permutations(range(n_filters))))
    fails = (
        patterns["pattern"].to_numpy()[:, None] >> np.arange(n_filters) & 1
    ).astype(bool)
    weights = np.array(patterns["weights"].to_pylist(), np.int64)
    steps = compute_removal_steps(fails, positions=orders.argsort(axis=1))

    scattered = np.zeros((len(orders), n_filters + 1, weights.shape[1]), np.int64)
    np.add.at(scattered, (np.arange(len(orders))[:, None], steps), weights[None])
    removed, *lost = np.moveaxis(scattered[:, :n_filters], 2, 0)
    shapley = np.zeros(n_filters, np.int64)
    np.add.at(shapley, orders, removed)
    n_docs = weights[:, 0]
    counts = {
        "kept": n_docs.sum() - removed.cumsum(axis=1),
        "removed": removed,
        "redundant": (n_docs @ fails)[orders] - removed,
        "unique_fails": ((n_docs * (fails.sum(axis=1) == 1)) @ fails)[orders],
        **dict(zip(losses, lost)),
        "shapley": shapley[orders],
    }
    places = {
        "part": pa.repeat(patterns["part"][0], orders.size),
        "filter_order": [
            "".join(names[i] for i in order) for order in orders for _ in order
        ],
        "step": np.tile(np.arange(1, n_filters + 1, dtype=np.int32), len(orders)),
    }
    return pa.table(places | {name: values.ravel() for name, values in counts.items()})
