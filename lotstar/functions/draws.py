"""Deterministic pseudorandom values derived from a seed, a salt and the row key.

`rand()` depends on partitioning and row order, so it changes when a task is retried or the cluster is resized.
Hashing the key gives each row the same value on every run.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from lotstar.functions.text import literal


@dataclass(frozen=True)
class RandomDraws:
    """Random value expressions for rows identified by the `key` columns. Different salts give independent values."""

    seed: int
    key: Sequence[str]

    def fraction(self, salt: str) -> str:
        """Sample uniformly from [0, 1) using the top 53 bits of the hash."""
        salted_seed = f"xxhash64({self.seed}L, {literal(salt)})"
        row_hash = f"xxhash64({', '.join(self.key)}, {salted_seed})"
        return f"(shiftrightunsigned({row_hash}, 11) / {2**53}D)"

    def happens(self, salt: str, probability: float) -> str:
        """Return a predicate that is true for each row with the given probability."""
        return (
            f"({self.fraction(salt)} < {probability}D)" if probability > 0 else "false"
        )

    def between(self, salt: str, low: float, high: float) -> str:
        """Sample a double uniformly between `low` and `high`."""
        return f"({low}D + {high - low}D * {self.fraction(salt)})"

    def integer(self, salt: str, low: int, high: int | str) -> str:
        """Sample an integer uniformly between `low` and `high`, inclusive."""
        return f"({low} + int({self.fraction(salt)} * ({high} - {low} + 1)))"

    def choice(self, salt: str, array: str) -> str:
        """Sample one element uniformly from a non-empty array."""
        return f"element_at({array}, {self.integer(salt, 1, f'size({array})')})"
