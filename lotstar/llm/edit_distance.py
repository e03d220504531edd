"""Banded bit-parallel edit distance as a Spark SQL expression.

The recurrence is Myers' bit-vector algorithm in the diagonal form of Hyyrö, "A Bit-Vector Algorithm for Computing
Levenshtein and Damerau Edit Distances" (2003): one integer holds the band of a column, and moves down a row each step.
"""

from __future__ import annotations

# The band has 2 * max_edits + 1 bits, and adding two bands must not overflow a signed 64-bit integer.
MAX_LIMIT = 30


def within_edits(text_a: str, text_b: str, max_edits: int) -> str:
    """Build a SQL predicate that checks whether two columns have a Levenshtein distance of at most `max_edits`."""
    if not 0 <= max_edits <= MAX_LIMIT:
        raise ValueError(f"The number of edits must be between 0 and {MAX_LIMIT}.")
    # Strip the common prefix and suffix, which need no edits. Append a sentinel so that neither remainder is empty.
    rows, columns = (
        f"split(substring({text}, head + 1, length({text}) - head - tail) || '$', '')"
        for text in (text_a, text_b)
    )
    return _let(
        f"abs(size(rows) - size(cols)) <= {max_edits} AND {_banded_distance(max_edits)} <= {max_edits}",
        shorter=f"least(length({text_a}), length({text_b}))",
        head=common_affix_length("left", text_a, text_b, "shorter"),
        tail=common_affix_length("right", text_a, text_b, "(shorter - head)"),
        rows=rows,
        cols=columns,
    )


def bigram_parity(text: str) -> str:
    """Build SQL for a 64-bit bigram parity sketch of a text. One edit flips at most four bits."""
    bits = "transform(letters, (letter, i) -> shiftleft(1L, hash(letter, get(letters, i + 1)) & 63))"
    return _let(
        f"aggregate({bits}, 0L, (parity, bit) -> parity ^ bit)",
        letters=f"split({text}, '')",
    )


def common_affix_length(side: str, text_a: str, text_b: str, max_length: str) -> str:
    """Build SQL that finds the common prefix (`left`) or suffix (`right`) length by binary search, up to `max_length`."""
    candidate = "known + shiftleft(1, bit)"
    affixes = (
        f"substring({text}, {'1' if side == 'left' else f'-({candidate})'}, {candidate})"
        for text in (text_a, text_b)
    )
    step = (
        f"if({candidate} <= {max_length} AND {' = '.join(affixes)}, {candidate}, known)"
    )
    return f"aggregate(sequence(int(log2({max_length} + 1)), 0, -1), 0, (known, bit) -> {step})"


def _banded_distance(max_edits: int) -> str:
    """Build SQL for the edit distance between the character arrays `rows` and `cols`.

    The result is exact up to `max_edits`; otherwise it is only guaranteed to exceed `max_edits`.

    Bit b of column j represents row j - max_edits + b. `up` and `down` mark positive and negative vertical deltas,
    and `flat` marks zero diagonal deltas. The distance is accumulated along the diagonal ending in the final cell.
    """
    band_mask = (1 << 2 * max_edits + 1) - 1
    above_diagonal_mask = (1 << max_edits) - 1
    match_mask = " | ".join(
        f"if(get(rows, j + {bit - max_edits}) = letter, {1 << bit}L, 0L)"
        for bit in range(2 * max_edits + 1)
    )
    step = _let(
        f"""named_struct(
            'up', ((flat & state.up) | ~(shiftright(flat, 1) | rising)) & {band_mask}L,
            'down', shiftright(flat, 1) & rising,
            'distance', state.distance + 1 - (shiftright(flat, {max_edits} + size(rows) - size(cols)) & 1L))""",
        flat=f"((((equal & state.up) + state.up) ^ state.up) | equal | state.down) & {band_mask}L",
        rising="state.down | ~(flat | state.up)",
    )
    initial_state = f"named_struct('up', {band_mask ^ above_diagonal_mask}L, 'down', {above_diagonal_mask}L, 'distance', bigint(abs(size(rows) - size(cols))))"
    return f"aggregate(transform(cols, (letter, j) -> {match_mask}), {initial_state}, (state, equal) -> {step}).distance"


def _let(body: str, **bindings: str) -> str:
    """Emulate let bindings in SQL. Each binding is evaluated once and is in scope for later bindings and `body`."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body
