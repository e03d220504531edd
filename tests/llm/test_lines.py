"""Tests for line deduplication, checked against a brute-force pairwise comparison."""

from random import Random
from string import ascii_letters

import duckdb
import pyarrow as pa
import pytest

from lotstar.llm import lines as lines_module
from lotstar.llm.edit_distance import bigram_parity, within_edits
from lotstar.llm.lines import dedup_lines
from tests.llm.corpus import (
    spy_on_input_row_counts,
    create_documents_df,
    generate_edge_case_rows,
    generate_text,
)
from tests.support import create_df, sort_rows, collect_sorted_tuples


def apply_random_edits(rng, line, num_edits):
    for _ in range(num_edits):
        pos = rng.choice([0, len(line), *rng.choices(range(len(line) + 1), k=6)])
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "🍪", " "])
            + line[pos + rng.randrange(2) :]
        )
    return line


def find_similar_lines_brute_force(rows, max_edits, min_chars):
    """Yield the expected deduplicated rows. DuckDB counts edits in bytes, so characters are mapped to unique bytes."""
    line_rows = [
        (doc_id, line_no, line)
        for doc_id, text in sorted(rows)
        for line_no, line in enumerate(text.split("\n"))
    ]
    line_rows = [row for row in line_rows if row[2].strip()]
    char_map = {
        ord(char): 33 + code
        for code, char in enumerate({char for *_, line in line_rows for char in line})
    }
    table = pa.table(
        {
            "turn": range(len(line_rows)),
            "line": [line.translate(char_map) for *_, line in line_rows],
        }
    )
    duplicates = duckdb.from_arrow(table).query(
        "lines",
        f"""
        SELECT DISTINCT a.turn FROM lines a JOIN lines b ON b.turn < a.turn
        WHERE CASE WHEN a.line = b.line THEN true
            WHEN least(length(a.line), length(b.line)) < {min_chars} THEN false
            WHEN abs(length(a.line) - length(b.line)) > {max_edits} THEN false
            ELSE levenshtein(a.line, b.line) <= {max_edits} END""",
    )
    removed_keys = {line_rows[i][:2] for (i,) in duplicates.fetchall()}
    for doc_id, text in rows:
        lines = list(enumerate(text.split("\n")))
        deduped_text = "\n".join(
            line for line_no, line in lines if (doc_id, line_no) not in removed_keys
        )
        yield doc_id, deduped_text, len(lines), [
            line_no for line_no, _ in lines if (doc_id, line_no) in removed_keys
        ]


def assert_matches_brute_force(spark, lines, max_edits, min_chars):
    Random(0).shuffle(lines)
    rows = [(doc_id, "\n".join(lines[doc_id::100])) for doc_id in range(100)]
    columns = ["doc_id", "text", "n_lines", "removed_lines"]
    result_df = dedup_lines(
        create_documents_df(spark, rows), max_edits, min_chars
    ).select(*columns)
    assert collect_sorted_tuples(result_df) == sort_rows(
        find_similar_lines_brute_force(rows, max_edits, min_chars)
    )


@pytest.mark.parametrize("limit", [0, 1, 2, 5])
def test_bit_parallel_edit_distance_matches_levenshtein(spark, limit):
    rng = Random(limit)
    texts = ["".join(rng.choices("aé🍪", k=rng.randrange(30))) for _ in range(1500)]
    pairs_df = create_df(
        spark,
        "a string, b string",
        [(text, apply_random_edits(rng, text, rng.randrange(9))) for text in texts],
    )
    parity_distance = f"bit_count({bigram_parity('a')} ^ {bigram_parity('b')})"
    is_mismatch = f"({within_edits('a', 'b', limit)}) != (levenshtein(a, b) <= {limit}) OR {parity_distance} > 4 * levenshtein(a, b)"
    assert collect_sorted_tuples(pairs_df.filter(f"nvl({is_mismatch}, true)")) == []


@pytest.mark.parametrize("max_edits, min_chars", [(2, 20), (0, 20), (3, 1)])
def test_finds_near_duplicate_lines_of_all_lengths(spark, max_edits, min_chars):
    rng = Random(max_edits)
    originals = [generate_text(rng, 30)[:length] for length in range(1, 140)]
    lines = [
        apply_random_edits(rng, line, rng.randrange(5))
        for line in originals
        for _ in range(5)
    ]
    assert_matches_brute_force(spark, [*lines, "", "", "  "], max_edits, min_chars)


def test_skewed_segment_buckets_are_pruned_or_tiled_without_losing_matches(
    spark, monkeypatch
):
    monkeypatch.setattr(lines_module, "TILE_LINES", 16)
    rng = Random(4)
    prefix = generate_text(rng, 30)[:40]
    template = generate_text(rng, 30)[:90]
    log_lines = [prefix + generate_text(rng, 9)[:20] for _ in range(150)]
    lines = [
        *log_lines,
        *(apply_random_edits(rng, line, 3) for line in log_lines),
        *(apply_random_edits(rng, template, 4) for _ in range(200)),
    ]
    lines += [f"Page {rng.randrange(10**5)} of the archive" for _ in range(150)]
    assert_matches_brute_force(spark, lines, 2, 20)


def test_avoids_all_pairs_comparison_for_templated_and_near_duplicate_lines(
    spark, monkeypatch
):
    monkeypatch.setattr(lines_module, "TILE_LINES", 32)
    comparison_counts = spy_on_input_row_counts(monkeypatch, lines_module, "_matched")
    rng = Random(6)
    templated_lines = [
        f"Your parcel {rng.getrandbits(48):012x} has left our depot and is on its way"
        for _ in range(600)
    ]
    seats = [row + seat for row in ascii_letters[:25] for seat in ascii_letters[:24]]
    near_duplicates = [f"Seat {seat} is in the upper hall" for seat in seats]
    lines = [
        *templated_lines,
        *(
            line.replace(line[14:18], f"{line[15:18]}z")
            for line in templated_lines[:20]
        ),
        *near_duplicates,
    ]
    assert_matches_brute_force(spark, lines, 2, 20)
    assert sum(comparison_counts) < 10 * len(lines)


def test_handles_edge_case_rows(spark):
    rows = generate_edge_case_rows(Random(5))
    long_text = rows[4][1]
    duplicate_text = rows[5][1]
    other_text = rows[7][1]
    first_line, second_line, *_ = long_text.split("\n")
    edited_text = f"!{first_line[:-1]}\n{second_line[:9]}!!!{second_line[9:]}\n\nx\nx"
    result_df = dedup_lines(
        create_documents_df(spark, [*rows, (2**62 + 1, edited_text)])
    )
    assert collect_sorted_tuples(
        result_df.select("row", "score", "`a.b`").distinct()
    ) == [("r", "s", 1)]
    assert collect_sorted_tuples(
        result_df.select("doc_id", "text", "n_lines", "removed_lines")
    ) == sort_rows(
        [
            *(
                (None, None, 0, []),
                (None, duplicate_text, 1, []),
                (-1, None, 0, []),
                (-2, "", 0, []),
            ),
            *((-3, " \n\t ", 2, []), (-4, "🍪", 1, []), (2**62, long_text, 6, [])),
            *(
                (900_001, duplicate_text, 1, []),
                (900_001, duplicate_text, 1, []),
                (900_001, other_text, 1, []),
                (900_002, "", 1, [0]),
            ),
            (2**62 + 1, f"{second_line[:9]}!!!{second_line[9:]}\n\nx", 5, [0, 4]),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(create_documents_df(spark, [])).collect() == []
