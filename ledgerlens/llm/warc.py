"""WARC archives: writing pages with repeated payloads as revisits, and reading archives of any size in parallel.

A large archive is read in splits, and a split can begin anywhere: also inside a
payload that quotes another archive. So every place that looks like a record is
only a candidate at first, with the offset where its length says that the next
record begins. Following these offsets from the start of the file, by pointer
jumping from split to split, tells which candidates are records.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.frames import saved

_MAGIC = "WARC/1."
_BEFORE = "\n" + _MAGIC
_END = "\r\n\r\n"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_FIELDS = {"type": "WARC-Type", "record_id": "WARC-Record-ID", "uri": "WARC-Target-URI", "refers_to": "WARC-Refers-To",
           "digest": "WARC-Payload-Digest"}
#: Bytes of the grid on which the parts of a block find their record.
_GRID = 1 << 20
_LENGTH = re.compile(rb"(?mi)^Content-Length:[ \t]*(\d+)[ \t]*\r?$")


def sha1_base32(data: Column) -> Column:
    """SHA-1 as WARC digests have it: 32 base32 letters."""
    fives = [F.lpad(F.conv(F.substring(F.sha1(data), 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*fives), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)


def write_archive(pages: DataFrame, folder: str, min_bytes: int = 0, date: str = "2025-01-01T00:00:00Z") -> None:
    """Writes one record per row of ``pages`` (page_id, url, html) into WARC files in ``folder``.

    Among equal payloads of at least ``min_bytes`` bytes the page with the
    smallest id is a response and the others revisit it; all others are
    responses. NULL html is an empty payload. NULL ids write records without
    a page number, which only other pages of the same payload can be revisited
    from if every one of its ids is NULL.
    """
    payload = F.coalesce("html", F.lit(""))
    size = F.octet_length(payload)
    marked = pages.select("page_id", "url", payload.alias("payload"), size.alias("size"),
                          sha1_base32(payload).alias("digest"))
    firsts = marked.where(F.col("size") >= min_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1 AND first_id IS NOT NULL")
    rows = marked.join(saved(firsts.drop("n"), "repeated-payloads"), "digest", "left")
    revisit = F.col("first_id").isNotNull() & ~F.col("first_id").eqNullSafe(F.col("page_id"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    line = lambda key, value: F.concat(F.lit(key + ": "), value, F.lit("\r\n"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    line("Content-Length", F.col("size").cast("string")), F.lit("\r\n"))
    block = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))
    record = F.concat(
        F.lit(_MAGIC + "1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", name("page_id")), line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To", name("first_id")), line(
            "WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", block.cast("string")), F.lit("\r\n"), http, F.when(revisit, "").otherwise(F.col("payload")))
    rows.select(record.alias("value")).write.option("lineSep", _END).text(folder)


def _candidates(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, int, int, bytes | None]]:
    """(file, block, place, content after the magic) for each piece of a split; None if it is no candidate.

    Places count from the first byte of the split's first piece.
    """
    here, place = None, 0
    for batch in batches:
        for file, block, value in zip(batch.file, batch.block, batch.value):
            if here != (file, block):
                here, place = (file, block), 0
                if block == 0:  # the only piece that no magic comes before
                    yield file, block, place, value[len(_MAGIC):] if value.startswith(_MAGIC.encode()) else None
                    place += len(value) + len(_BEFORE)
                    continue
            yield file, block, place - len(_MAGIC), value
            place += len(value) + len(_BEFORE)


def _measure(content: bytes) -> tuple[int, int] | None:
    """Lengths of a record's header and of its block, if it has both."""
    end = content.find(_END.encode())
    if end < 0 and content.endswith(b"\r\n\r"):  # a block that starts with the magic has taken the last line feed
        end = len(content) - 3
    found = _LENGTH.search(content[:end + 2]) if end >= 0 else None
    return (end + len(_END), int(found[1])) if found else None


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Candidates with their contents and lengths, and one more row for each split, without a start, that tells its length."""
    columns = ["file", "block", "start", "content", "header_size", "block_size"]
    rows, held, here, end = [], 0, None, 0
    for file, block, start, content in _candidates(batches):
        if here not in (None, (file, block)):
            rows.append((*here, None, None, None, end))
        here, end = (file, block), start + len(_MAGIC) + len(content or b"") + len(_BEFORE)
        if content is not None:
            rows.append((file, block, start, content, *(_measure(content) or (None, None))))
            held += len(content)
        if held > 8 << 20:
            yield pd.DataFrame(rows, columns=columns).astype(_SIZES)
            rows, held = [], 0
    if here:
        rows.append((*here, None, None, None, end))
        yield pd.DataFrame(rows, columns=columns).astype(_SIZES)


_SIZES = {"start": "Int64", "header_size": "Int64", "block_size": "Int64"}


def _successors(found: pd.DataFrame) -> pd.DataFrame:
    """Per candidate of a split where its successor would begin, and where its chain leaves the split."""
    end, found = int(found.block_size[found.start.isna()].iloc[0]), found[found.start.notna()].sort_values("start")
    leave: dict[int, int | None] = {}
    after = (found.start + len(_MAGIC) + found.header_size + found.block_size + len(_END)).tolist()
    for start, later in zip(reversed(found.start.tolist()), reversed(after)):
        leave[start] = None if later is pd.NA else later if later >= end - len(_MAGIC) else leave.get(later)
    return pd.DataFrame({"file": found.file, "block": found.block, "start": found.start, "next": pd.array(after, "Int64"),
                         "leave": pd.array([leave[s] for s in found.start], "Int64")})


def _walk(found: pd.DataFrame) -> pd.DataFrame:
    """The candidates of a split that the chain from its ``entry`` does not meet."""
    after, at, met = dict(zip(found.start, found.next)), found.entry.iloc[0], set()
    while at in after and at not in met:
        met.add(at)
        at = after[at]
    return found.loc[~found.start.isin(met), ["file", "block", "start"]]


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Records of all WARC files under ``path``.

    Returns file, start (byte offset), type, record_id, uri, refers_to, digest
    (as the header states it), http (header of the answer, if any), payload
    (binary, without the HTTP header) and size, the payload's length according
    to its headers, also where a revisit leaves it out.
    """
    pieces = spark.read.option("lineSep", _BEFORE).text(path).select(
        F.col("value").cast("binary").alias("value"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"))
    # Read once: how a file is split can change from one reading to the next.
    scanned = saved(pieces.mapInPandas(_parse, "file string, block long, start long, content binary, header_size long, "
                                               "block_size long"), "candidates", "zstd")
    order = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = saved(scanned.where("start IS NULL").select(
        "file", "block", F.coalesce(F.sum("block_size").over(order), F.lit(0)).alias("base")), "splits")
    chains = saved(scanned.drop("content").groupBy("file", "block").applyInPandas(
        _successors, "file string, block long, start long, next long, leave long"), "chains").join(bases, ["file", "block"]).select(
        "file", "block", *[(F.col(c) + F.col("base")).alias(c) for c in ("start", "next", "leave")])

    # Where chains enter a split. From the file's start on, each turn doubles how many splits are followed.
    entered = chains.select("file", F.col("leave").alias("start")).where("start IS NOT NULL").distinct()
    jumps = chains.select("file", "start", "leave").join(
        entered.unionByName(chains.where("start = 0").select("file", "start")).distinct(), ["file", "start"]).checkpoint()
    reached = chains.where("start = 0").select("file", "start").checkpoint()
    count = reached.count()
    while True:
        onward = reached.join(jumps, ["file", "start"]).select("file", F.col("leave").alias("start")).where(
            "start IS NOT NULL")
        reached = reached.unionByName(onward).distinct().checkpoint()
        before, count = count, reached.count()
        if count == before:
            break
        then = jumps.select("file", F.col("start").alias("leave"), F.col("leave").alias("later"))
        jumps = jumps.join(then, ["file", "leave"]).select("file", "start", F.col("later").alias("leave")).checkpoint()
    entries = chains.join(reached, ["file", "start"], "left_semi").groupBy("file", "block").agg(F.min("start").alias("entry"))
    false_starts = saved(
        chains.join(entries, ["file", "block"], "left").withColumn("entry", F.coalesce("entry", F.lit(-1)))
        .groupBy("file", "block").applyInPandas(_walk, "file string, block long, start long"), "false-starts")

    sizes = {c: F.coalesce(c, F.lit(0)) for c in ("header_size", "block_size")}
    parsed = scanned.where("start IS NOT NULL").withColumns(sizes).join(bases, ["file", "block"]).withColumns(
        {"start": F.col("start") + F.col("base"),
         "end": F.col("start") + F.col("base") + len(_MAGIC) + F.col("header_size") + F.col("block_size")})
    keys = ["file", "block", "start"]
    records = parsed.join(false_starts, keys, "left_anti")
    # A block that holds the magic was cut there; its parts are the false starts up to the record's end.
    is_cut = F.octet_length("content") < F.col("header_size") + F.col("block_size")
    cell = lambda place: F.floor(F.col(place) / _GRID)
    cut = records.where(is_cut).select("file", F.col("start").alias("owner"), "end",
                                       F.explode(F.sequence(cell("start"), cell("end"))).alias("cell"))
    parts = parsed.join(false_starts, keys, "left_semi").select(
        "file", F.col("start").alias("at"), cell("start").alias("cell"), "content")
    rests = cut.join(parts, ["file", "cell"]).where("at > owner AND at < end").groupBy(
        "file", F.col("owner").alias("start")).agg(F.array_sort(F.collect_list(F.struct("at", "content"))).alias("parts")).select(
        "file", "start", F.aggregate("parts", F.lit(b""), lambda s, p: F.concat(s, F.lit(_BEFORE.encode()), p["content"]))
        .alias("rest"))
    field = lambda name, at: F.nullif(F.regexp_extract(at, rf"(?mi)^{name}:[ \t]*(.*?)[ \t]*\r?$", 1), F.lit(""))
    whole = F.when(F.col("rest").isNull(), F.col("content")).otherwise(F.concat("content", "rest"))
    http_size = F.octet_length(F.substring_index(F.col("body").cast("string"), _END, 1)) + len(_END)
    answers = field("Content-Type", "head").startswith("application/http") & (http_size <= F.octet_length("body"))
    return (
        records.join(saved(rests, "cut-blocks"), ["file", "start"], "left")
        .select("file", "start", F.substring("content", F.lit(1), F.col("header_size").cast("int")).cast("string").alias("head"),
                F.substring(whole, (F.col("header_size") + 1).cast("int"), F.col("block_size").cast("int")).alias("body"))
        .withColumn("http_size", F.when(answers, http_size).otherwise(0))
        .withColumn("http", F.when(answers, F.substring("body", F.lit(1), F.col("http_size")).cast("string")))
        .select("file", "start", *[field(name, "head").alias(c) for c, name in _FIELDS.items()], "http",
                F.substring("body", F.col("http_size") + 1, F.octet_length("body")).alias("payload"))
        .withColumn("size", F.coalesce(field("Content-Length", "http").cast("long"), F.octet_length("payload").cast("long")))
    )
