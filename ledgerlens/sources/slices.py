"""Tables that are kept current slice by slice.

A slice is what shares one value in each of a few columns, such as one source
and day. A merge writes only the slices it replaces, into a folder of its own,
and then publishes a list of where every slice of the table now lies. Lists are
numbered, and a number can be taken once: of two merges at a time the later one
builds on the list of the earlier. Readers see a whole list or the one before.
There is one list entry for each slice, so a list stays small where slices are
days and sources.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class SliceConflict(RuntimeError):
    """Another merge has replaced one of the same slices since this one began; run it again on the current inputs."""


@dataclass(frozen=True)
class SliceList:
    """Where each slice lies (path below the slice columns -> merge), and which batches the table holds."""

    number: int = 0
    slices: dict[str, str] = field(default_factory=dict)
    batches: tuple[int, ...] = ()


def _lists(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/lists")
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def current_list(spark: SparkSession, root: str) -> SliceList:
    """The newest published list; an empty one where there is no table yet."""
    folder, fs = _lists(spark, root)
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    published = [name for name in names if name.endswith(".json") and not name.startswith("_")]
    if not published:
        return SliceList()
    text = spark.read.text(f"{root.rstrip('/')}/lists/{max(published)}", wholetext=True).first()[0]
    content = json.loads(text)
    return SliceList(content["number"], content["slices"], tuple(content["batches"]))


def _publish(spark: SparkSession, root: str, new: SliceList) -> bool:
    """Publishes a list under its number; False if another merge took the number first."""
    jvm = spark.sparkContext._jvm
    folder, fs = _lists(spark, root)
    draft = jvm.org.apache.hadoop.fs.Path(folder, f"_{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.write(bytearray(json.dumps(new.__dict__).encode()))
    out.close()
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(folder.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    target = jvm.org.apache.hadoop.fs.Path(folder, f"{new.number:012d}.json")
    try:
        files.rename(fs.makeQualified(draft), fs.makeQualified(target), options)
    except Exception:
        fs.delete(draft, False)
        if fs.exists(target):
            return False
        raise
    return True


def replace_slices(df: DataFrame, root: str, by: Sequence[str], touched: Iterable[str], base: SliceList,
                   batch_id: int | None = None) -> SliceList:
    """Replaces the ``touched`` slices of the table at ``root`` by the rows of ``df`` and returns the new list.

    ``touched`` are slice paths such as ``source=A/day=2025-01-31``; those without
    rows in ``df`` become empty. ``base`` is the list that was current when the
    inputs were read. Slices that other merges have replaced since are kept;
    if one of them is among ``touched``, nothing changes and SliceConflict is raised.
    """
    spark, merge = df.sparkSession, uuid.uuid4().hex
    path = f"{root.rstrip('/')}/data/merge={merge}"
    df.hint("rebalance", *by).write.partitionBy(*by).parquet(path)
    written = spark.read.schema(df.schema).parquet(path).select(*by).distinct().collect()
    filled = {slice_path(by, row) for row in written}
    touched = set(touched) | filled
    while True:
        now = current_list(spark, root)
        if any(now.slices.get(s) != base.slices.get(s) for s in touched):
            raise SliceConflict(f"another merge changed the same slices of {root}")
        kept = {s: m for s, m in now.slices.items() if s not in touched}
        batches = now.batches if batch_id is None else (*now.batches, batch_id)
        new = SliceList(now.number + 1, kept | dict.fromkeys(sorted(filled), merge), batches)
        if _publish(spark, root, new):
            return new


def slice_path(by: Sequence[str], values: Sequence) -> str:
    """The path of a slice; values are dates, numbers or plain words."""
    return "/".join(f"{name}={value}" for name, value in zip(by, values))


def read_slices(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The table at ``root`` as its newest list has it."""
    data = f"{root.rstrip('/')}/data"
    paths = [f"{data}/merge={merge}/{part}" for part, merge in current_list(spark, root).slices.items()]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", data).parquet(*paths).select(*schema.fieldNames())
