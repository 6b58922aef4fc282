"""The topic partition that Kafka's default partitioner gives a text key."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MASK = 0xFFFFFFFF
_MULTIPLIER = 0x5BD1E995
_SEED = 0x9747B28C


def murmur2(data: bytes) -> int:
    """32-bit MurmurHash2 of ``data`` with Kafka's seed, as an unsigned number."""
    value = _SEED ^ len(data)
    whole = len(data) & ~3
    for at in range(0, whole, 4):
        word = int.from_bytes(data[at:at + 4], "little") * _MULTIPLIER & _MASK
        word = (word ^ word >> 24) * _MULTIPLIER & _MASK
        value = value * _MULTIPLIER & _MASK ^ word
    if whole < len(data):
        value = (value ^ int.from_bytes(data[whole:], "little")) * _MULTIPLIER & _MASK
    value = (value ^ value >> 13) * _MULTIPLIER & _MASK
    return value ^ value >> 15


@F.pandas_udf(IntegerType())
def _positive_hash(keys: pd.Series) -> pd.Series:
    codes, distinct = pd.factorize(keys)
    hashes = pd.Series([murmur2(key.encode("utf-8")) & 0x7FFFFFFF for key in distinct], dtype="int32")
    return hashes.take(codes).reset_index(drop=True)


def key_partition(key: Column, partitions: int) -> Column:
    """Partition of a non-null text key in a topic of ``partitions`` partitions."""
    return F.pmod(_positive_hash(key), F.lit(int(partitions)))
