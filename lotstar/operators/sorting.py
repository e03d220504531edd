"""Hash prefixes that speed up sorting by string keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

SORT_HASH = "_sort_hash"


def prepend_sort_hash(
    keys: Sequence[str], *dfs: DataFrame
) -> tuple[list[str], list[DataFrame]]:
    """Prepend `SORT_HASH`, a hash of the string keys, to `keys` and add it to each input of an aggregation or join.

    Spark sorts on an eight-byte prefix of the first key and fetches both rows whenever prefixes are equal, as they are
    for all batch numbers in a month. The original keys still follow the hash, so collisions cannot merge distinct keys.
    """
    schemas = [dict(df.dtypes) for df in dfs]
    string_keys = [
        key for key in keys if all(schema.get(key) == "string" for schema in schemas)
    ]
    if not string_keys or SORT_HASH in keys:
        return list(keys), list(dfs)
    return [SORT_HASH, *keys], [
        df.selectExpr("*", f"xxhash64({', '.join(string_keys)}) AS {SORT_HASH}")
        for df in dfs
    ]
