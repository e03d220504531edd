"""Tests for suffix-array deduplication, checked against a brute-force index of all sliding windows."""

from itertools import groupby
from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from lotstar.llm import repeats
from lotstar.llm.fragments import Fragmenter
from lotstar.llm.hashing import BASE
from lotstar.llm.repeats import remove_repeats
from lotstar.llm.suffix_sort import sort_suffixes
from tests.llm.corpus import create_documents_df, generate_edge_case_rows, generate_text
from tests.support import sort_rows, collect_dicts, collect_sorted_tuples


def remove_repeats_brute_force(rows, min_bytes):
    """Yield the expected document id, remaining bytes and removed spans for each row."""
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in encoded_rows if row[0] is not None):
        for start in range(len(text) - min_bytes + 1):
            first_doc_by_window.setdefault(text[start : start + min_bytes], doc_id)
    for doc_id, text in encoded_rows:
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - min_bytes + 1 if doc_id is not None else 0):
            if first_doc_by_window[text[start : start + min_bytes]] < doc_id:
                removed_mask[start : start + min_bytes] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed_mask.__getitem__)
            if is_removed
        ]
        yield doc_id, np.frombuffer(text, np.uint8)[~removed_mask].tobytes(), [
            (run[0], run[-1] + 1) for run in runs
        ]


def collect_results(df):
    rows = collect_dicts(df)
    return sort_rows(
        (row["doc_id"], row["kept"], [tuple(span.values()) for span in row["spans"]])
        for row in rows
    )


@pytest.mark.parametrize(
    "base", [BASE, 1], ids=["sound hash", "hash that collides on every anagram"]
)
def test_sorts_suffixes_in_byte_order_with_exact_common_prefix_lengths(base):
    data = np.random.default_rng(1).integers(97, 100, 3000, dtype=np.uint8)
    starts = np.arange(len(data) - 8)
    text = data.tobytes()
    suffixes, lcp_lengths = sort_suffixes(data, starts, data[starts], 9, base)
    windows = [text[start : start + 9] for start in suffixes]
    assert sorted(suffixes) == list(starts)
    assert windows == sorted(windows)
    assert list(lcp_lengths[1:]) == [
        len(commonprefix(pair)) for pair in zip(windows, windows[1:])
    ]


def test_matches_brute_force_on_duplicates_shared_passages_periodic_text_and_edge_cases(
    spark,
):
    rng = Random(1)
    edge_case_rows = generate_edge_case_rows(rng)
    passage = generate_text(rng, 12)
    long_text = edge_case_rows[4][1]
    texts = [
        generate_text(rng, 8) + passage + generate_text(rng, 8) for _ in range(900)
    ]
    texts += [
        long_text[start : start + rng.randint(35, 70)] + "|"
        for start in range(0, len(long_text), 997)
    ]
    texts += [
        "a" * 49,
        "a" * 5000,
        "a" * 50,
        "ab" * 40,
        "b" + "ab" * 30,
        "\0" * 70,
        "\0" * 51,
        long_text[1000:200_000],
    ]
    texts += ["x" * 30, "x" * 30, "x" * 60]
    rows = [*zip(rng.sample(range(-900, 9000), len(texts)), texts), *edge_case_rows]
    assert collect_results(
        remove_repeats(create_documents_df(spark, rows), bucket_bytes=20_000)
    ) == sort_rows(remove_repeats_brute_force(rows, 50))


@pytest.mark.parametrize("min_bytes", [1, 7, 16])
def test_custom_min_bytes_matches_brute_force_on_low_entropy_text(spark, min_bytes):
    rng = Random(min_bytes)
    rows = [
        (doc_id, "".join(rng.choices("abé", [9, 5, 1], k=rng.randrange(90))))
        for doc_id in range(300)
    ]
    assert collect_results(
        remove_repeats(create_documents_df(spark, rows), min_bytes)
    ) == sort_rows(remove_repeats_brute_force(rows, min_bytes))


def test_removes_whole_characters_and_preserves_other_columns(spark):
    result_df = remove_repeats(
        create_documents_df(spark, [(1, "Ĥmiddleä"), (2, "<ämiddleö>")]),
        8,
        whole_characters=True,
    )
    assert collect_sorted_tuples(
        result_df.selectExpr("string(kept)", "row", "score", "`a.b`", "size(spans)")
    ) == [
        ("<>", "r", "s", 1, 1),
        ("Ĥmiddleä", "r", "s", 1, 0),
    ]


def test_duplicate_passages_emit_one_anchor_report_per_bucket():
    duplicates_batch = pa.record_batch(
        {"doc_id": range(3000), "bytes": [generate_text(Random(2), 12).encode()] * 3000}
    )
    (output_batch,) = repeats._report_anchors(
        Fragmenter(50), 100, iter([duplicates_batch])
    )
    record_counts = output_batch["records"].to_numpy()
    assert record_counts.max() < 2 * record_counts.sum() / 100


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_documents_df(spark, [])).collect() == []
