"""Exact and fuzzy line deduplication using only built-in DataFrame functions.

Near duplicates are found with a partition-based edit distance join. Each line is indexed under
``max_edits + 1`` segments, so any line within that distance contains at least one of them unchanged and at
nearly the same position. Lines probe the index with the few substrings their length allows, and each
candidate is verified.

Only hashes are shuffled until the lines that share a segment with another line are known. Lines in an
oversized bucket usually follow a template. Their common prefix and suffix are stripped, which preserves edit
distance, and the join is repeated on the remainder. The few outliers that do not fit the template are compared
directly with the rest of the bucket. If there is no template, the segment itself is removed. A probe is
therefore never compared with many more than ``max_bucket`` lines, and candidate pairs are never materialized.

The line numbers to fetch, and later to remove, are broadcast if their measured size is small enough.
Full texts are shuffled for these joins only when it is not.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    row_number,
    struct,
    xxhash64,
)

from batchgate.functions.sql import quote
from batchgate.llm.edit_distance import (
    PARITY_FLIPS_PER_EDIT,
    bigram_parity,
    within_edit_distance,
)
from batchgate.llm.frames import (
    CheckpointFn,
    attach,
    column,
    document_key,
    checkpoint_table,
    let,
    scratch_tables,
    with_struct_fields,
)
from batchgate.llm.joins import measured_side, prepare_for_skew_join, unbounded_side
from batchgate.runtime.workspace import freeing_checkpoints

_LINE_KEY = ["doc_id", "variant", "line_no"]
_HAS_WORD = r"'[^\\x20\\x09-\\x0D]'"


def dedup_lines(
    docs: DataFrame,
    *,
    max_edits: int = 2,
    min_fuzzy_chars: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_bucket: int = 2048,
) -> DataFrame:
    """Remove duplicate lines from the text, and add ``n_lines`` and ``removed_lines`` (zero-based line numbers).

    Lines are split on ``\\n`` and ordered by document id, then by line number. A line is removed if it equals
    an earlier line, or if both have at least ``min_fuzzy_chars`` characters and their edit distance is at most
    ``max_edits``. The earlier line counts even if it is also removed. Blank lines are kept.

    Null text stays null and has no lines. Rows with a null id are unchanged and do not affect other rows.
    Rows with the same id and text are treated as one document and get the same result. Different texts with the
    same id are ordered by hash. ``max_bucket`` bounds the work per probe and never changes the result.
    Lines and texts may be of any length. Empty input gives empty output, and the two added columns overwrite
    existing columns of the same name.
    """
    keyed_docs = docs.select(
        *document_key(id_col, text_col), column(text_col).alias("text")
    ).filter("doc_id IS NOT NULL")
    with scratch_tables(docs.sparkSession, "lines") as checkpoint:
        lines = checkpoint(_hash_lines(keyed_docs, max_edits, min_fuzzy_chars))
        exact_duplicates = checkpoint(_find_exact_duplicates(lines))
        candidate_keys = checkpoint(
            _find_candidate_lines(lines).join(
                unbounded_side(exact_duplicates), _LINE_KEY, "anti"
            )
        )
        with freeing_checkpoints(docs.sparkSession):
            candidates = checkpoint(_with_line_text(candidate_keys, keyed_docs))
        duplicates = reduce(
            DataFrame.union,
            _find_near_duplicates(candidates, max_edits, max_bucket, checkpoint),
            exact_duplicates,
        )
        removed = checkpoint_table(
            duplicates.groupBy("doc_id", "variant").agg(
                collect_set("line_no").alias("numbers")
            ),
            "lines",
        )
    docs, removed_col = attach(
        docs, removed, "numbers", id_col, text_col, measured_side
    )
    text = quote(text_col)
    deduped_text = f"array_join(transform(array_except(sequence(0, size(lines) - 1), {removed_col}), n -> lines[n]), '\\n')"
    fields = struct(
        expr(
            f"if({removed_col} IS NULL, {text}, {let('lines', _split_lines(text), deduped_text)})"
        ).alias(text_col),
        expr(
            f"bigint(coalesce(octet_length({text}) - octet_length(replace({text}, '\\n')) + 1, 0)) AS n_lines"
        ),
        expr(f"coalesce(sort_array({removed_col}), array()) AS removed_lines"),
    )
    return with_struct_fields(docs, fields).drop(removed_col)


def _split_lines(text: str) -> str:
    return f"split({text}, '\\n')"


def _segment_width(length: str, max_edits: int) -> str:
    """Return SQL for a line's segment width, truncated to three significant bits so similar lengths share an index."""
    width = f"int(greatest({length}, 0) div {max_edits + 1})"
    dropped_bits = f"greatest(length(bin({width})) - 3, 0)"
    return f"shiftleft(shiftright({width}, {dropped_bits}), {dropped_bits})"


def _probe_keys(text: str, scope: str, max_edits: int) -> str:
    """Return SQL for the keys under which near duplicates of ``text`` may be indexed, including its own segments.

    The last segment is anchored at the end of the line, and the others are contiguous from its start. Some unchanged
    segment ``i`` has at most ``i`` edits before it and ``max_edits - i`` after it, which bounds how far it can shift.
    """
    starts = [
        (i, f"{i} * width + {shift}", shift == 0)
        for i in range(max_edits)
        for shift in range(-i, i + 1)
    ]
    probes = ", ".join(
        f"""named_struct(
            'key', xxhash64({scope}, {segment}, width, substring({text}, {start} + 1, width)),
            'start', {start}, 'width', width, 'own', {is_unshifted} AND width = widths[0])"""
        for segment, start, is_unshifted in [
            *starts,
            (max_edits, "chars - width", True),
        ]
    )
    widths = ", ".join(
        _segment_width(f"chars + {delta}", max_edits)
        for delta in (0, -max_edits, max_edits)
    )
    all_probes = let(
        "widths",
        f"array_distinct(array({widths}))",
        f"flatten(transform(widths, width -> array({probes})))",
    )
    return let(
        "chars",
        f"length({text})",
        f"filter({all_probes}, p -> p.start BETWEEN 0 AND chars - p.width)",
    )


def _hash_lines(docs: DataFrame, max_edits: int, min_fuzzy_chars: int) -> DataFrame:
    """Return the line key, 128-bit hash and probe keys of each non-blank line."""
    lines = docs.selectExpr(
        "doc_id", "variant", f"posexplode({_split_lines('text')}) AS (line_no, line)"
    )
    is_long_enough = f"length(left(line, {min_fuzzy_chars})) = {min_fuzzy_chars}"
    return lines.filter(f"line RLIKE {_HAS_WORD}").selectExpr(
        *_LINE_KEY,
        "xxhash64(line) AS hash_1",
        "xxhash64(1, line) AS hash_2",
        f"if({is_long_enough}, {_probe_keys('line', '0L', max_edits)}.key, NULL) AS keys",
    )


def _find_exact_duplicates(lines: DataFrame) -> DataFrame:
    line_key = struct(*_LINE_KEY)
    hash_cols = ["hash_1", "hash_2"]
    duplicate_groups = (
        lines.groupBy(hash_cols)
        .agg(F.min(line_key).alias("first"), count("*").alias("n"))
        .filter("n > 1")
    )
    return (
        lines.join(prepare_for_skew_join(duplicate_groups), hash_cols)
        .filter(line_key > col("first"))
        .select(*_LINE_KEY)
    )


def _find_candidate_lines(lines: DataFrame) -> DataFrame:
    """Return the line keys of lines that share a probe key with a non-identical line."""
    entries = lines.select(*_LINE_KEY, "hash_1", explode("keys").alias("key"))
    shared_keys = (
        entries.groupBy("key")
        .agg((F.min("hash_1") != F.max("hash_1")).alias("shared"))
        .filter("shared")
    )
    return entries.join(prepare_for_skew_join(shared_keys), "key", "semi").select(
        *_LINE_KEY
    )


def _with_line_text(line_keys: DataFrame, docs: DataFrame) -> DataFrame:
    line_numbers = line_keys.groupBy("doc_id", "variant").agg(
        collect_set("line_no").alias("numbers")
    )
    selected_lines = let(
        "lines",
        _split_lines("text"),
        "transform(numbers, n -> named_struct('line_no', n, 'line', get(lines, n)))",
    )
    matched_docs = docs.join(measured_side(line_numbers), ["doc_id", "variant"])
    lines = matched_docs.selectExpr("doc_id", "variant", f"inline({selected_lines})")
    return lines.selectExpr(
        *_LINE_KEY,
        "line",
        "length(line) AS n_chars",
        f"{bigram_parity('line')} AS parity",
    )


def _find_near_duplicates(
    lines: DataFrame, max_edits: int, max_bucket: int, checkpoint: CheckpointFn
) -> list[DataFrame]:
    """Return the line keys of near duplicates of earlier lines, as one DataFrame per iteration."""
    line_cols = lines.columns
    pending = lines.selectExpr("*", "line AS rest", "0L AS scope", "true AS indexed")
    duplicates = []
    while True:
        entries = pending.selectExpr(
            "*", f"inline({_probe_keys('rest', 'scope', max_edits)})"
        )
        entries = entries.withColumn("indexed", col("indexed") & col("own"))
        # Lines with no segment left to remove are almost all near duplicates, so their probes short-circuit.
        buckets = entries.filter("indexed AND width > 0").groupBy("key")
        hot_keys = checkpoint(
            buckets.count().filter(f"count > {max_bucket}").drop("count")
        )
        unskewed = entries.join(hot_keys, "key", "anti").selectExpr(
            *line_cols, "key", "indexed", "true AS probes"
        )
        if hot_keys.isEmpty():
            return [*duplicates, checkpoint(_verify_candidates(unskewed, max_edits))]
        members = checkpoint(
            _with_common_affixes(
                checkpoint(entries.join(hot_keys, "key", "semi")), max_bucket // 4
            )
        )
        duplicates.append(
            checkpoint(
                _verify_candidates(
                    unskewed.union(
                        _build_outlier_entries(members, line_cols, max_bucket)
                    ),
                    max_edits,
                )
            )
        )
        pending = checkpoint(_shortened(members, line_cols))


def _with_common_affixes(members: DataFrame, max_outliers: int) -> DataFrame:
    """Add the lengths of the prefix (``head``) and suffix (``tail``) shared by nearly all members of an oversized bucket.

    Up to ``max_outliers`` members may differ in each affix, and are flagged as ``stray``. ``has_template`` is true if
    the two affixes together are at least as long as the bucket's segment. ``n_members`` is the bucket size.
    """
    sampled_line = F.min(struct(xxhash64(*_LINE_KEY), "rest"))["rest"]
    representatives = members.groupBy("key").agg(
        sampled_line.alias("model"), count("*").alias("n_members")
    )
    with_affixes = (
        members.join(prepare_for_skew_join(representatives), "key")
        .selectExpr(
            "*",
            f"{_common_affix_length('left', 'least(length(rest), length(model))')} AS own_head",
        )
        .selectExpr(
            "*",
            f"{_common_affix_length('right', 'least(length(rest), length(model)) - own_head')} AS own_tail",
        )
        .drop("model")
    )
    affix_lengths = with_affixes.selectExpr(
        "key", "stack(2, true, own_head, false, own_tail) AS (is_head, chars)"
    )
    ranked = affix_lengths.withColumn(
        "rank", row_number().over(Window.partitionBy("key", "is_head").orderBy("chars"))
    )
    templates = (
        ranked.filter(f"rank = {max_outliers + 1}")
        .groupBy("key")
        .agg(
            expr("max(if(is_head, chars, NULL)) AS head"),
            expr("max(if(is_head, NULL, chars)) AS tail"),
        )
    )
    return with_affixes.join(prepare_for_skew_join(templates), "key").selectExpr(
        "*",
        "head + tail >= width AS has_template",
        "has_template AND (own_head < head OR own_tail < tail) AS stray",
    )


def _common_affix_length(side: str, limit: str) -> str:
    """Return SQL that binary-searches the common prefix or suffix length of ``rest`` and ``model``, up to ``limit``."""
    next_length = "(n + shiftleft(1, power))"
    is_shared = f"{next_length} <= most AND {side}(rest, {next_length}) = {side}(model, {next_length})"
    powers = "sequence(length(bin(most)) - 1, 0, -1)"
    return let(
        "most",
        limit,
        f"aggregate({powers}, 0, (n, power) -> if({is_shared}, {next_length}, n))",
    )


def _build_outlier_entries(
    members: DataFrame, line_cols: list[str], max_bucket: int
) -> DataFrame:
    """Build salted join entries that compare each outlier with every member of its bucket.

    All members probe the outliers, and the outliers probe the other members in salted sub-buckets.
    """
    members = members.join(
        prepare_for_skew_join(members.filter("stray").select("key").distinct()),
        "key",
        "semi",
    )
    n_salts = f"ceil(n_members / {max_bucket})"
    salts = f"if(stray, sequence(1L, {n_salts}), array(pmod(xxhash64({', '.join(_LINE_KEY)}), {n_salts}) + 1))"
    return members.selectExpr(
        "*", f"explode(array_append({salts}, 0L)) AS piece"
    ).selectExpr(
        *line_cols,
        "xxhash64(key, piece) AS key",
        "stray = (piece = 0) AS indexed",
        "stray OR piece = 0 AS probes",
    )


def _shortened(members: DataFrame, line_cols: list[str]) -> DataFrame:
    """Strip the template or segment from each line for the next join. Buckets with the same template share a scope."""
    without_affixes = "substring(rest, head + 1, length(rest) - head - tail)"
    without_segment = "concat(left(rest, start), substring(rest, start + width + 1))"
    remainders = members.filter("NOT stray").groupBy(
        *line_cols,
        expr(f"if(has_template, {without_affixes}, {without_segment}) AS rest"),
        expr(
            "if(has_template, xxhash64(head, left(rest, head), right(rest, tail)), key) AS scope"
        ),
    )
    return remainders.agg(F.max("indexed").alias("indexed"))


def _verify_candidates(entries: DataFrame, max_edits: int) -> DataFrame:
    """Return the line keys of probes within ``max_edits`` of an earlier line. Each probe stops at its first match."""
    index = entries.filter("indexed").select(
        *(col(name).alias(f"other_{name}") for name in entries.columns)
    )
    is_match = f"""key = other_key AND CASE
        WHEN abs(n_chars - other_n_chars) > {max_edits} THEN false
        WHEN bit_count(parity ^ other_parity) > {PARITY_FLIPS_PER_EDIT * max_edits} THEN false
        WHEN (doc_id, variant, line_no) <= (other_doc_id AS doc_id, other_variant AS variant, other_line_no AS line_no)
            THEN false
        ELSE {within_edit_distance("line", "other_line", max_edits)} END"""
    return (
        entries.filter("probes")
        .join(unbounded_side(index), expr(is_match), "semi")
        .select(*_LINE_KEY)
    )
