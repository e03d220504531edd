"""Line deduplication using a partition-based edit-distance join, implemented in pure Spark SQL.

Each line is split into `max_edits + 1` segments, so any line within that edit distance contains at least one segment
unchanged at a nearby position (Li et al., "Pass-Join", 2011). Segments are indexed by line length, each line probes the
index with the few substrings that could match, and candidates are verified with a banded bit-parallel edit distance.

Exact duplicates are collapsed first, and text is fetched only for candidate lines. Hot keys (segments shared by many
distinct lines) are split by removing the segment and the lines' common prefix and suffix, then segmenting the remainder.
Keys that stay hot hold near-duplicates, most of which match an earlier line within one small block. Only the unmatched
lines are compared with all lines of the key, in tiles of bounded size. Pairs are never materialized: the search for a
line stops at its first earlier match.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count_if,
    expr,
    first,
    length,
    sort_array,
    xxhash64,
)

from lotstar.llm.documents import (
    DOCUMENT_KEY,
    key_documents,
    join_findings,
    restore_with_results,
)
from lotstar.llm.edit_distance import bigram_parity, common_affix_length, within_edits
from lotstar.llm.steps import materialize_step
from lotstar.operators.joins import lookup
from lotstar.operators.reshape import union_all
from lotstar.operators.sizing import repartition_small_input
from lotstar.session import shuffle_partitions
from lotstar.sources.scratch import scratch_scope

_LINE_KEY = (*DOCUMENT_KEY, "line_number")
_LINE_KEY_STRUCT = f"struct({', '.join(_LINE_KEY)})"
# Lines are treated as equal when two independent hashes (96 bits in total) match.
_DIGEST_COLUMNS = ("long_hash", "short_hash")
# Approximate number of lines per tile on each of the probe and index sides.
TILE_LINES = 256
# Computing a sketch costs about as much as verifying this many pairs, so skip it for lines with fewer candidates.
_SKETCH_THRESHOLD = 8


def dedup_lines(docs: DataFrame, max_edits: int = 2, min_chars: int = 20) -> DataFrame:
    """Remove each line that is equal to an earlier line of the corpus, or within `max_edits` character edits of one.

    Lines are split on line feeds and ordered by `doc_id`, then line number, so duplicates within a document are also
    removed. An earlier line counts as a match even if it is itself removed. Lines shorter than `min_chars` only match
    exactly, and blank lines are always kept. Returns every row with its remaining `text`, `n_lines`, and
    `removed_lines` (zero-based line numbers).

    Null text stays null and, like empty text, has no lines. Rows with the same id and text are treated as one document
    and get the same result; different texts with the same id are ordered by hash. Rows with a null id are excluded from
    matching. Lines are compared in full regardless of length. Result columns overwrite input columns of the same name.
    """
    rows = key_documents(repartition_small_input(docs))
    texts = rows.filter("doc_id IS NOT NULL").drop("row")
    with scratch_scope():
        lines = materialize_step(_extract_line_features(texts, max_edits, min_chars))
        distinct_lines = materialize_step(
            lines.groupBy(*_DIGEST_COLUMNS).agg(
                expr(f"min({_LINE_KEY_STRUCT}) AS first"),
                first("keys").alias("keys"),
                F.count("*").alias("copies"),
            )
        )
        duplicate_digests = materialize_step(
            distinct_lines.filter("copies > 1").select(*_DIGEST_COLUMNS, "first")
        )
        exact_dups = (
            lookup(lines.drop("keys"), duplicate_digests, _DIGEST_COLUMNS)
            .filter(f"{_LINE_KEY_STRUCT} > first")
            .select(*_LINE_KEY)
        )
        near_dups = _find_near_duplicates(
            distinct_lines.select("first.*", "keys"), texts, max_edits
        )
        removed = (
            exact_dups.union(near_dups)
            .groupBy(*DOCUMENT_KEY)
            .agg(sort_array(collect_set("line_number")).alias("gone"))
        )
        removed = materialize_step(removed, lasting=True)
    return _remove_lines(join_findings(rows, removed))


def _extract_line_features(
    texts: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """Return the line key, digest and segment keys of every non-blank line."""
    lines = texts.selectExpr(
        *DOCUMENT_KEY, r"posexplode(split(text, '\n')) AS (line_number, rest)"
    )
    lines = lines.filter(r"rest RLIKE '\\S'").selectExpr(
        "*", "length(rest) AS chars", "0L AS key"
    )
    keys_sql = f"if(chars >= {min_chars}, {_substrings_sql(max_edits, '{key}')}, array()) AS keys"
    return lines.selectExpr(
        *_LINE_KEY, "xxhash64(rest) AS long_hash", "hash(rest) AS short_hash", keys_sql
    )


def _substrings_sql(max_edits: int, element_template: str) -> str:
    """Build a SQL array that applies `element_template` to each substring of `rest` that may match a similar line's segment.

    Lengths with the same four leading bits form a length class and share a segment width. Segment i may be shifted by
    up to i characters, and the last is anchored at the end. The first `max_edits + 1` elements are the line's own segments.
    """
    rounded_length = "chars + d - pmod(chars + d, shiftleft(1, greatest(length(bin(chars + d)) - 4, 0)))"
    length_deltas = ", ".join(
        map(str, sorted(range(-max_edits, max_edits + 1), key=abs))
    )
    length_classes = f"array_distinct(transform(filter(array({length_deltas}), d -> chars + d >= 0), d -> {rounded_length}))"
    width = f"int(class DIV {max_edits + 1})"
    starts = [(segment, f"{segment} * {width} + 1") for segment in range(max_edits)] + [
        (max_edits, f"chars - {width} + 1")
    ]
    starts += [
        (i, f"{i} * {width} + {shift + 1}")
        for i in range(max_edits)
        for shift in range(-i, i + 1)
        if shift
    ]
    elements = [
        element_template.format(
            key=f"xxhash64(key, class, {segment}, substring(rest, greatest({start}, 1), {width}))",
            rest=f"overlay(rest, '', greatest({start}, 1), {width})",
        )
        for segment, start in starts
    ]
    return (
        f"flatten(transform({length_classes}, class -> array({', '.join(elements)})))"
    )


def _find_near_duplicates(
    distinct_lines: DataFrame, texts: DataFrame, max_edits: int
) -> DataFrame:
    """Return the line keys of distinct lines that are within `max_edits` of an earlier line."""
    probes = distinct_lines.selectExpr(*_LINE_KEY, "posexplode(keys) AS (turn, key)")
    probes = probes.selectExpr(*_LINE_KEY, "key", f"turn <= {max_edits} AS indexed")
    candidates = materialize_step(
        lookup(probes, materialize_step(_find_candidate_keys(probes)), ["key"])
    )
    lines = materialize_step(_fetch_lines(candidates, texts))
    probes = _split_hot_keys(candidates, lines, max_edits).join(lines, list(_LINE_KEY))
    probes = materialize_step(
        probes.withColumn("place", expr(_LINE_KEY_STRUCT)).drop(*_LINE_KEY)
    )
    segments = probes.filter("indexed")
    if block_matches := _find_block_duplicates(
        probes.filter(f"segments > {TILE_LINES}"), max_edits
    ):
        probes, segments = _recount_probes(
            probes.join(union_all(block_matches), "place", "left_anti"), segments
        )
    return union_all(
        [*block_matches, _matched(*_replicate_to_tiles(probes, segments), max_edits)]
    ).select("place.*")


def _find_candidate_keys(entries: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Return keys shared by an indexed segment and another probe, with counts of each. Segments also count as probes."""
    counts = entries.groupBy("key", *extra_group_cols).agg(
        F.count("*").alias("probes"), count_if("indexed").alias("segments")
    )
    return counts.filter("probes > 1 AND segments > 0")


def _fetch_lines(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    line_keys = candidates.groupBy(*_LINE_KEY).agg(F.max("probes").alias("met"))
    lines_by_doc = line_keys.groupBy(*DOCUMENT_KEY).agg(
        expr("collect_list(struct(line_number, met)) AS wanted")
    )
    split_docs = texts.join(lines_by_doc, list(DOCUMENT_KEY)).selectExpr(
        *DOCUMENT_KEY, "wanted", r"split(text, '\n') AS lines"
    )
    extract_sql = "transform(wanted, one -> struct(one.line_number, one.met, all[one.line_number]))"
    selected_lines_sql = f"transform(array(lines), all -> {extract_sql})[0]"
    lines = split_docs.selectExpr(
        *DOCUMENT_KEY, f"inline({selected_lines_sql}) AS (line_number, met, line)"
    ).distinct()
    sketch_sql = (
        f"if(met >= {_SKETCH_THRESHOLD}, {bigram_parity('line')}, NULL) AS sketch"
    )
    return lines.selectExpr(*_LINE_KEY, "line", "length(line) AS chars", sketch_sql)


def _split_hot_keys(
    candidates: DataFrame, lines: DataFrame, max_edits: int
) -> DataFrame:
    """Repeatedly split each hot key by segmenting the remainder of its lines, while that halves its comparisons.

    Removing an unchanged segment that two lines share does not increase their edit distance, so no match is lost.
    """
    is_hot = f"segments > {TILE_LINES}"
    hot_entries = candidates.filter(is_hot)
    if hot_entries.isEmpty():
        return candidates
    hot_lines = lines.join(hot_entries, list(_LINE_KEY), "left_semi")
    hot_lines = hot_lines.selectExpr(
        *_LINE_KEY,
        "line AS rest",
        "0L AS key",
        "true AS indexed",
        "0L AS probes",
        "0L AS segments",
    )
    key_counts = materialize_step(
        hot_entries.select("key", "probes", "segments").distinct()
    )
    hot_entries = lookup(
        _generate_probes(hot_lines, max_edits).drop("parent", "cost"),
        key_counts,
        ["key"],
    )
    finalized = []
    while True:
        child_probes = materialize_step(
            _generate_probes(_trim_common_affixes(hot_entries), max_edits)
        )
        child_keys = materialize_step(
            _find_candidate_keys(child_probes, "parent", "cost")
        )
        costs = child_keys.groupBy("parent", "cost").agg(
            expr("sum(double(probes) * segments) AS finer_cost")
        )
        unsplit_keys = materialize_step(
            costs.filter("2 * finer_cost > cost").selectExpr(
                "parent AS key", "true AS stuck"
            )
        )
        finalized.append(
            lookup(candidates, unsplit_keys, ["key"], "left").filter(
                f"stuck OR NOT {is_hot}"
            )
        )
        refined_keys = child_keys.join(
            unsplit_keys.selectExpr("key AS parent"), "parent", "left_anti"
        ).drop("parent", "cost")
        candidates = materialize_step(
            lookup(
                child_probes.drop("parent", "cost"),
                materialize_step(refined_keys),
                ["key"],
            )
        )
        hot_entries = candidates.filter(is_hot)
        if hot_entries.isEmpty():
            columns = [*_LINE_KEY, "key", "indexed", "probes", "segments"]
            return union_all(df.select(*columns) for df in [*finalized, candidates])


def _trim_common_affixes(hot_entries: DataFrame) -> DataFrame:
    """Strip each key's common prefix and suffix from `rest`, leaving the variable part of templated lines."""
    bounds = hot_entries.groupBy("key").agg(
        expr("min(length(rest)) AS shortest"),
        *(expr(f"{agg_fn}(rest) AS {agg_fn}_head") for agg_fn in ("min", "max")),
        *(
            expr(f"reverse({agg_fn}(reverse(rest))) AS {agg_fn}_tail")
            for agg_fn in ("min", "max")
        ),
    )
    affixes = bounds.withColumn(
        "head", expr(common_affix_length("left", "min_head", "max_head", "shortest"))
    )
    affixes = affixes.withColumn(
        "tail",
        expr(common_affix_length("right", "min_tail", "max_tail", "(shortest - head)")),
    )
    hot_entries = lookup(
        hot_entries, materialize_step(affixes.select("key", "head", "tail")), ["key"]
    )
    return hot_entries.withColumn(
        "rest", expr("substring(rest, head + 1, length(rest) - head - tail)")
    )


def _generate_probes(entries: DataFrame, max_edits: int) -> DataFrame:
    """Generate probes from each entry's `rest`. Each probe carries the remainder after removing its own substring."""
    substrings = _substrings_sql(
        max_edits, "named_struct('key', {key}, 'rest', {rest})"
    )
    probes = entries.withColumn("chars", length("rest")).selectExpr(
        "*", f"posexplode({substrings}) AS (turn, probe)"
    )
    parent_exprs = [
        f"indexed AND turn <= {max_edits} AS indexed",
        "key AS parent",
        "double(probes) * segments AS cost",
    ]
    return probes.selectExpr(*_LINE_KEY, "probe.*", *parent_exprs)


def _find_block_duplicates(hot_entries: DataFrame, max_edits: int) -> list[DataFrame]:
    """Find lines that match an earlier line in the same block, reblocking the rest while each pass halves the row count."""
    block_sql = f"pmod(xxhash64(key, place), ceil(probes / {TILE_LINES}))"
    matches, previous_count = [], math.inf
    while 0 < 2 * (remaining_count := hot_entries.count()) <= previous_count:
        blocks = hot_entries.withColumn("tile", expr(f"xxhash64(key, {block_sql})"))
        matches.append(
            materialize_step(
                _matched(blocks, blocks.filter("indexed"), max_edits).distinct()
            )
        )
        (hot_entries,) = _recount_probes(
            hot_entries.join(matches[-1], "place", "left_anti")
        )
        hot_entries = hot_entries.filter(f"probes > {TILE_LINES}")
        previous_count = remaining_count
    return matches


def _recount_probes(probes: DataFrame, *other_dfs: DataFrame) -> list[DataFrame]:
    """Update the per-key `probes` count in every input DataFrame, dropping keys with no remaining probes."""
    probes = materialize_step(probes)
    counts = materialize_step(probes.groupBy("key").agg(F.count("*").alias("probes")))
    return [
        lookup(entries.drop("probes"), counts, ["key"])
        for entries in (probes, *other_dfs)
    ]


def _replicate_to_tiles(probes: DataFrame, segments: DataFrame) -> list[DataFrame]:
    """Replicate probes and indexed segments so that each probe-segment pair of a key lands in exactly one `tile`."""
    num_blocks = {
        count_col: f"ceil({count_col} / {TILE_LINES})"
        for count_col in ("probes", "segments")
    }
    own_block = {
        count_col: f"pmod(xxhash64(place), {count})"
        for count_col, count in num_blocks.items()
    }
    all_blocks = {
        count_col: f"explode(sequence(0L, {count} - 1))"
        for count_col, count in num_blocks.items()
    }
    sides = (
        probes.selectExpr(
            "*", f"{own_block['probes']} AS across", f"{all_blocks['segments']} AS down"
        ),
        segments.selectExpr(
            "*", f"{all_blocks['probes']} AS across", f"{own_block['segments']} AS down"
        ),
    )
    return [
        side.withColumn("tile", xxhash64("key", "across", "down")) for side in sides
    ]


def _matched(probes: DataFrame, segments: DataFrame, max_edits: int) -> DataFrame:
    """Return the line key (`place`) of each probe within `max_edits` of an earlier line indexed in the same tile."""
    num_partitions = shuffle_partitions(probes.sparkSession)
    later, earlier = (
        side.select("tile", "place", "line", "chars", "sketch")
        .repartition(num_partitions, "tile")
        .alias(name)
        for name, side in (("later", probes), ("earlier", segments))
    )
    join_condition = f"""later.tile = earlier.tile AND CASE
        WHEN earlier.place >= later.place OR abs(earlier.chars - later.chars) > {max_edits} THEN false
        WHEN bit_count(earlier.sketch ^ later.sketch) > {4 * max_edits} THEN false
        ELSE {within_edits("earlier.line", "later.line", max_edits)} END"""
    return later.join(earlier.hint("merge"), expr(join_condition), "left_semi").select(
        "place"
    )


def _remove_lines(rows: DataFrame) -> DataFrame:
    remaining_text_sql = "array_join(transform(array_except(sequence(0, size(all) - 1), gone), i -> all[i]), '\\n')"
    return restore_with_results(
        rows,
        text=expr(
            rf"if(gone IS NULL, row.text, transform(array(split(text, '\n')), all -> {remaining_text_sql})[0])"
        ),
        n_lines=expr(
            r"if(text = '', 0, octet_length(text) - octet_length(replace(text, '\n')) + 1)"
        ),
        removed_lines=expr("coalesce(gone, array())"),
    )
