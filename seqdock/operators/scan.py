"""Ordered running aggregates that stay balanced when one key is huge.

A window ``partitionBy(key).orderBy(t)`` puts every row of a key into one task,
so a job or an instrument holding a third of all rows would stall one
executor.  ``ordered_scan`` instead range-partitions on (key, order): a hot key
spans many partitions.  Each partition is scanned batch by batch with pandas,
and the only cross-partition state (the running value of the key that
continues from the previous partition) comes from one summary row per
partition, so it is bounded by the partition count, never by the data.

The range-partitioned rows are checkpointed to the shared checkpoint folder so
the summary pass and the scan pass read identical partitions, even after an
executor is lost.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqdock.session import cut_lineage

OPS = ("sum", "max", "lag")
_NULL_KEY = "\x00null"


def _key_frame(pdf: pd.DataFrame, keys: Sequence[str]) -> pd.DataFrame:
    if not keys:
        return pd.DataFrame({"_k": np.zeros(len(pdf), dtype=np.int8)})
    return pdf[list(keys)].astype("string").fillna(_NULL_KEY)


def _key_json(kdf: pd.DataFrame, i: int) -> str:
    return json.dumps([str(v) for v in kdf.iloc[i].tolist()])


def _to_json(v) -> str:
    if v is None or (not isinstance(v, str) and pd.isna(v)):
        return json.dumps(None)
    if isinstance(v, pd.Timestamp):
        return json.dumps({"ts": int(v.value)})
    if isinstance(v, str):
        return json.dumps(v)
    if isinstance(v, (np.integer, int)):
        return json.dumps(int(v))
    return json.dumps(float(v))


def _from_json(s: str):
    v = json.loads(s)
    if isinstance(v, dict):
        return pd.Timestamp(v["ts"], unit="ns")
    return v


class _Scanner:
    """Scans sorted batches of one partition, carrying state between batches."""

    def __init__(self, keys, value, op, exclusive, carry_key=None, carry=None):
        self.keys, self.value, self.op, self.exclusive = list(keys), value, op, exclusive
        self.carry_key, self.carry = carry_key, carry

    def batch(self, pdf: pd.DataFrame) -> pd.Series:
        kdf = _key_frame(pdf, self.keys)
        starts = kdf.ne(kdf.shift()).any(axis=1).to_numpy()
        starts[0] = True
        seg = pd.Series(np.cumsum(starts) - 1, index=pdf.index)
        vals = pdf[self.value]
        first_key = _key_json(kdf, 0)
        carried = self.carry_key == first_key and self.carry is not None
        head = (seg == 0).to_numpy()
        if self.op == "lag":
            res = vals.groupby(seg).shift(1).astype(object)
            res = res.where(res.notna(), None)
            if carried:
                res.iloc[0] = self.carry
            state = vals.iloc[-1]
            state = None if pd.isna(state) else state
        else:
            if self.op == "sum":
                incl = vals.fillna(0).groupby(seg).cumsum()
                if carried:
                    incl[head] = incl[head] + self.carry
            else:
                incl = vals.groupby(seg).cummax()
                incl = incl.groupby(seg).ffill()
                if carried:
                    part = incl[head]
                    incl[head] = part.where(part.notna() & (part >= self.carry), self.carry)
            state = incl.iloc[-1]
            state = None if pd.isna(state) else state
            if self.exclusive:
                res = incl.groupby(seg).shift(1).astype(object)
                res = res.where(res.notna(), None)
                if carried:
                    res.iloc[0] = self.carry
            else:
                res = incl.astype(object).where(incl.notna(), None)
        self.carry_key = _key_json(kdf, len(pdf) - 1)
        self.carry = state
        return res, first_key


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    op: str,
    out: str,
    exclusive: bool = False,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: a running ``op`` of ``value`` per ``keys`` in ``order``.

    ``sum`` and ``max`` include the current row unless ``exclusive``; ``lag``
    is the previous row's value of the same key (null on the first row).
    ``order`` must make the rows of one key totally ordered.
    """
    if op not in OPS:
        raise ValueError(f"unknown op {op}")
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(c).asc_nulls_first() for c in [*keys, *order]]
    ranged = cut_lineage(df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols))
    keys = list(keys)

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = _Scanner(keys, value, op, False)
        first_key = None
        for pdf in batches:
            if pdf.empty:
                continue
            _, fk = scanner.batch(pdf.reset_index(drop=True))
            first_key = first_key or fk
        if first_key is None:
            return
        yield pd.DataFrame(
            {
                "pid": [TaskContext.get().partitionId()],
                "first_key": [first_key],
                "last_key": [scanner.carry_key],
                "last_value": [_to_json(scanner.carry)],
            }
        )

    summary = ranged.mapInPandas(
        summarize, "pid int, first_key string, last_key string, last_value string"
    ).collect()
    carries: dict[int, tuple[str, str]] = {}
    chain_key, chain_value = None, None
    for r in sorted(summary, key=lambda r: r.pid):
        if r.first_key == chain_key:
            carries[r.pid] = (chain_key, chain_value)
        seg_value = _from_json(r.last_value)
        single = r.first_key == r.last_key
        if single and r.last_key == chain_key and op != "lag":
            if chain_value is None:
                chain_value = seg_value
            elif seg_value is not None:
                chain_value = chain_value + seg_value if op == "sum" else max(chain_value, seg_value)
        else:
            chain_value = seg_value
        chain_key = r.last_key
    carries_json = {pid: (k, _to_json(v)) for pid, (k, v) in carries.items()}

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pid = TaskContext.get().partitionId()
        ck, cv = carries_json.get(pid, (None, _to_json(None)))
        scanner = _Scanner(keys, value, op, exclusive, ck, _from_json(cv))
        for pdf in batches:
            if pdf.empty:
                continue
            pdf = pdf.reset_index(drop=True)
            res, _ = scanner.batch(pdf)
            pdf[out] = res
            yield pdf

    value_type = ranged.schema[value].dataType
    out_type = (
        T.LongType()
        if op == "sum" and isinstance(value_type, (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.BooleanType))
        else value_type
    )
    out_schema = T.StructType(list(ranged.schema.fields) + [T.StructField(out, out_type, True)])
    return ranged.mapInPandas(scan, out_schema)
