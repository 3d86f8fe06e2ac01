"""Tables kept slice by slice: what merges write, keep and refuse. All rows are made up for the tests."""

import glob
import tempfile

import pytest

from ledgerlens.sources import slices

BY = ("source", "day")


def _rows(spark, *rows):
    return spark.createDataFrame(rows, "day int, amount long, source string")


def _content(spark, root):
    return sorted(map(tuple, slices.read_slices(spark, root, _rows(spark, (1, 1, "a")).schema).collect()))


def test_merges_at_the_same_time_both_count(spark):
    root = tempfile.mkdtemp(prefix="slices-", dir="/tmp")
    assert _content(spark, root) == []
    first = slices.replace_slices(_rows(spark, (1, 10, "a"), (2, 20, "a"), (1, 30, "b")), root, BY, [], slices.SliceList(), 0)
    # Both began with the first list.
    slices.replace_slices(_rows(spark, (1, 11, "a")), root, BY, ["source=a/day=1"], first, 1)
    last = slices.replace_slices(_rows(spark, (2, 21, "a"), (2, 22, "a")), root, BY, ["source=a/day=2"], first, 2)
    assert _content(spark, root) == [(1, 11, "a"), (1, 30, "b"), (2, 21, "a"), (2, 22, "a")]
    assert last.batches == (0, 1, 2) and last == slices.current_list(spark, root)
    assert len(glob.glob(f"{root}/data/*/*/*")) == 5  # each merge wrote its own slices only


def test_merges_of_one_slice_at_the_same_time_conflict(spark):
    root = tempfile.mkdtemp(prefix="slices-", dir="/tmp")
    first = slices.replace_slices(_rows(spark, (1, 10, "a"), (2, 20, "a")), root, BY, [], slices.SliceList())
    slices.replace_slices(_rows(spark, (1, 11, "a")), root, BY, ["source=a/day=1"], first)
    with pytest.raises(slices.SliceConflict):
        slices.replace_slices(_rows(spark, (1, 12, "a")), root, BY, ["source=a/day=1"], first)
    assert _content(spark, root) == [(1, 11, "a"), (2, 20, "a")]


def test_a_taken_number_is_not_taken_again(spark):
    root = tempfile.mkdtemp(prefix="slices-", dir="/tmp")
    assert slices._publish(spark, root, slices.SliceList(1, {"source=a/day=1": "x"})) is True
    assert slices._publish(spark, root, slices.SliceList(1, {"source=a/day=1": "y"})) is False
    assert slices.current_list(spark, root).slices == {"source=a/day=1": "x"}


def test_a_slice_without_rows_becomes_empty(spark):
    root = tempfile.mkdtemp(prefix="slices-", dir="/tmp")
    first = slices.replace_slices(_rows(spark, (1, 10, "a"), (2, 20, "a")), root, BY, [], slices.SliceList())
    slices.replace_slices(_rows(spark, (1, 10, "a")).limit(0), root, BY, ["source=a/day=1"], first)
    assert _content(spark, root) == [(2, 20, "a")]
