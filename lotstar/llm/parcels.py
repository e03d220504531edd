"""Shuffle many small records as compressed binary blocks (parcels), which is much cheaper than one row per record."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lotstar.llm.arrays import find_run_offsets

PARCEL_SCHEMA = "bucket int, layout string, records long, content binary"


def serialize_by_bucket(records: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    """Serialize a structured array into one compressed parcel per non-empty bucket."""
    order = np.argsort(bucket_ids, kind="stable")
    offsets = find_run_offsets(bucket_ids[order])
    payloads = [
        _compress(records[order[start:stop]]) for start, stop in pairwise(offsets)
    ]
    return pa.record_batch(
        {
            "bucket": pa.array(bucket_ids[order[offsets[:-1]]], pa.int32()),
            "layout": pa.repeat(_layout_key(records.dtype), len(payloads)),
            "records": np.diff(offsets),
            "content": pa.array(payloads, pa.binary()),
        }
    )


def partition_by_bucket(parcels: DataFrame, num_buckets: int) -> DataFrame:
    """Repartition parcels into one partition per bucket."""
    return parcels.repartitionById(num_buckets, col("bucket"))


def deserialize_records(
    batches: Sequence[pa.RecordBatch], dtype: np.dtype
) -> np.ndarray:
    """Deserialize all parcels whose layout matches `dtype` into a single structured array."""
    parcels = [
        parcel
        for batch in batches
        for parcel in batch.to_pylist()
        if parcel["layout"] == _layout_key(dtype)
    ]
    records = np.empty(sum(parcel["records"] for parcel in parcels), dtype)
    start = 0
    for parcel in parcels:
        _decompress(parcel["content"], records[start : start + parcel["records"]])
        start += parcel["records"]
    return records


def _layout_key(dtype: np.dtype) -> str:
    return ",".join(dtype.names)


def _planes(records: np.ndarray) -> list[np.ndarray]:
    """Return a byte view of each field. Scalar fields are transposed so their mostly equal high bytes compress well."""
    byte_matrix = records.view(np.uint8).reshape(len(records), records.itemsize)
    fields = [
        (dtype, byte_matrix[:, start : start + dtype.itemsize])
        for dtype, start in records.dtype.fields.values()
    ]
    return [plane if dtype.shape else plane.T for dtype, plane in fields]


def _compress(records: np.ndarray) -> bytes:
    return pa.compress(
        b"".join(plane.tobytes() for plane in _planes(records)), "zstd", asbytes=True
    )


def _decompress(payload: bytes, records: np.ndarray) -> None:
    data = np.frombuffer(pa.decompress(payload, records.nbytes, "zstd"), np.uint8)
    for plane in _planes(records):
        plane[:], data = data[: plane.size].reshape(plane.shape), data[plane.size :]
