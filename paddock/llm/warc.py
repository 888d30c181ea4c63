"""WARC archives with revisit records, and a globally ordered index of their captures.

Archives are written and read through Spark, so they can lie in any store that Spark reaches.
Reading gives each archive a locally sorted run of index rows; the runs are merged by URL key and
time with a loser tree, one key range per task. A task holds only the pieces of runs that overlap
at the current key, so neither a range nor the number of archives has to fit in memory.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import itertools
import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.session import new_work_dir

MIN_REVISIT_BYTES = 1000
RECORDS_PER_ARCHIVE = 20_000
ROWS_PER_RANGE = 1_000_000  # of the index; a task merges one key range
KEYS_PER_RANGE = 50  # sampled to cut the ranges
END = "\r\n\r\n"

INDEX = ("url_key string, captured_at string, page_id long, record_type string, payload_bytes long, "
         "payload_digest string, refers_to long, archive string, position long")
COLUMNS = [column.split()[0] for column in INDEX.split(", ")]
KEY = COLUMNS[:3]  # a range is cut by these


def _headers(*pairs: tuple[str, Column]) -> Column:
    """``Name: value`` lines; a header with a null value is left out."""
    return F.concat_ws("\r\n", *(F.concat(F.lit(f"{name}: "), value) for name, value in pairs))


def write_archives(pages: DataFrame, path: str, captured_at: str) -> None:
    """Write one WARC record per page: a response, or a revisit of an equal payload.

    Of the pages with equal payloads of at least 1000 bytes the one with the largest page_id is
    the response. A null html is an empty payload; line breaks in a url are percent-encoded.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("size", F.octet_length("html")).withColumn("digest", F.sha1("html"))
    shared = (pages.filter(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest")
              .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    joined = pages.join(shared, "digest", "left")
    revisit = F.coalesce(F.col("original") != F.col("page_id"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit(END), F.when(revisit, "").otherwise(F.col("html")))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    url = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    head = _headers(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")), ("WARC-Record-ID", urn("page_id")),
        ("WARC-Date", F.lit(captured_at)), ("WARC-Target-URI", url),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("WARC-Refers-To", F.when(revisit, urn("original"))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length("http").cast("string")))
    records = joined.withColumn("http", http).select(
        F.concat(F.lit("WARC/1.1\r\n"), head, F.lit(END), F.col("http")).alias("value"))
    (records.write.option("lineSep", END).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(path))


def url_key(url: str) -> str:
    """Sort key that puts the pages of a domain together: ``org,example)/path``."""
    host, slash, path = url.partition("://")[2].partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")" + slash + path


def read_records(stream: io.BufferedIOBase) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Position, headers and block of each record, by the lengths that the headers state."""
    position = 0
    while stream.readline().startswith(b"WARC/"):
        headers = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(": ")
            headers[name] = value.rstrip("\r\n")
        block = stream.read(int(headers["Content-Length"]))
        yield position, headers, block
        stream.read(len(END))
        position += 1


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Index rows of all archives below ``path``; those of one archive are sorted by key and time."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        page = lambda urn: int(urn[len("<urn:page:") : -1]) if urn else None
        for batch in batches:
            for archive, content in zip(batch["path"], batch["content"]):
                run = []
                with gzip.open(io.BytesIO(content)) as stream:
                    for position, h, block in read_records(stream):
                        head, _, payload = block.partition(END.encode())
                        size, digest = int(head.rpartition(b"Content-Length: ")[2]), h["WARC-Payload-Digest"][5:]
                        if h["WARC-Type"] == "response" and digest != hashlib.sha1(payload).hexdigest():
                            raise ValueError(f"{archive}: record {position} doesn't match its digest")
                        run.append((url_key(h.get("WARC-Target-URI", "")), h["WARC-Date"],
                                    page(h.get("WARC-Record-ID")), h["WARC-Type"], size, digest,
                                    page(h.get("WARC-Refers-To")), archive, position))
                run.sort(key=_order)
                yield pd.DataFrame(run, columns=COLUMNS).astype(
                    {"page_id": "Int64", "refers_to": "Int64"})

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(parse, INDEX)


def _order(row: tuple) -> tuple:
    """By key, time, page and place; a missing page comes last."""
    return row[0], row[1], row[2] is None, row[2] or 0, row[7], row[8]


def _play(keys: list[tuple]) -> tuple[list[int], int]:
    """The loser of the match at each inner node of the tree over ``keys``, and the winner of all."""
    k = len(keys)
    best, losers = [0] * k + list(range(k)), [0] * k
    for node in range(k - 1, 0, -1):
        a, b = best[2 * node : 2 * node + 2]
        best[node], losers[node] = (b, a) if keys[b] < keys[a] else (a, b)
    return losers, best[1]


def merge_runs(runs: Iterable[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs, which come in the order of their first rows, with a loser tree.

    A run takes a leaf of the tree when its first row is next, and gives it back at its end.
    """
    done = (1,)  # comes after the key of any row
    keys, heads, rests, free = [done], [None], [iter(())], [0]
    losers, winner = _play(keys)
    for run in itertools.chain(runs, [None]):
        first = (0, *_order(run[0])) if run else done
        while keys[winner] < first:
            yield heads[winner]
            heads[winner] = next(rests[winner], None)
            keys[winner] = (0, *_order(heads[winner])) if heads[winner] else done
            if not heads[winner]:
                free.append(winner)
            node = (winner + len(keys)) // 2
            while node:
                if keys[losers[node]] < keys[winner]:
                    losers[node], winner = winner, losers[node]
                node //= 2
        if not run:
            continue
        if not free:
            free = list(range(len(keys), 2 * len(keys)))
            keys, heads, rests = keys + [done] * len(free), heads + [None] * len(free), rests + [iter(())] * len(free)
            losers, winner = _play(keys)
        leaf = free.pop()
        rests[leaf] = iter(run)
        keys[leaf], heads[leaf] = first, next(rests[leaf])
        # The new row comes before all others: who won where it now wins is a loser there.
        loser, winner = winner, leaf
        while loser != leaf:
            a, b = loser + len(keys), leaf + len(keys)
            while a != b:
                a, b = a // 2, b // 2
            losers[a], loser = loser, losers[a]


def merge_index(index: DataFrame) -> DataFrame:
    """All captures in one global order by URL key and time.

    Ranges are cut by key, time and page, so that a URL with very many captures spreads over tasks.
    Runs are cut at the bounds of ranges and shipped in pieces; only the pieces are brought into order,
    by their first rows. An index whose rows aren't sorted by archive gives shorter runs and the same result.
    ``index`` is read three times, so it should be a stored table. An empty one gives no rows.
    """
    index = index.select(COLUMNS)
    n = index.count()
    ranges = max(index.sparkSession.sparkContext.defaultParallelism, math.ceil(n / ROWS_PER_RANGE))
    sample = index.sample(min(1.0, KEYS_PER_RANGE * ranges / max(n, 1)), seed=0).select(*KEY, *[F.lit(0)] * 6)
    sample = sorted(_order(row)[:4] for row in sample.collect())
    bounds = [sample[len(sample) * i // ranges] for i in range(1, ranges)] if sample else []

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            orders = [_order(row) for row in zip(*(column.to_pylist() for column in batch.columns))]
            places = [bisect_right(bounds, order[:4]) for order in orders]
            starts = [i for i in range(len(orders))
                      if not i or orders[i] < orders[i - 1] or places[i] != places[i - 1]]
            if starts:
                rows = pa.StructArray.from_arrays(batch.columns, names=COLUMNS)
                firsts = batch.select(KEY).take(pa.array(starts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([places[i] for i in starts], pa.int32()), *firsts.columns,
                     pa.ListArray.from_arrays(pa.array([*starts, len(orders)], pa.int32()), rows)],
                    names=["range", *KEY, "rows"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = merge_runs([tuple(row.values()) for row in run.as_py()] for batch in batches for run in batch["rows"])
        while rows := list(itertools.islice(merged, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], COLUMNS)

    kinds = [pa.string() if column.endswith(" string") else pa.int64() for column in INDEX.split(", ")]
    layout = T.StructType([T.StructField("range", T.IntegerType()), *index.select(KEY).schema,
                           T.StructField("rows", T.ArrayType(index.schema))])
    first = F.element_at("rows", 1)
    ordered = index.mapInArrow(cut, layout).repartitionByRange(ranges, "range").sortWithinPartitions(
        "range", "url_key", "captured_at", F.col("page_id").asc_nulls_last(), first["archive"], first["position"])
    return ordered.select("rows").mapInArrow(merge, INDEX)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and list the captures in index order."""
    root = new_work_dir(spark, "warc")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), f"{root}/archives", "2024-01-01T00:00:00Z")
    read_index(spark, f"{root}/archives").write.parquet(f"{root}/runs")
    merged = merge_index(spark.read.parquet(f"{root}/runs"))
    return merged.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key",
                         "captured_at")
