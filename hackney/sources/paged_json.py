"""Paged JSON APIs read with ``$limit`` / ``$offset`` as a Spark data source.

Pages are fetched on the executors: partition i of n reads pages i, i+n,
i+2n, ... until its first empty page, so the scan stops at the end of the
data whichever order pages arrive in, and every record is read exactly once.
A page that cannot be fetched fails the job rather than ending the scan.

The fetcher is injectable: any picklable callable ``fetch(offset, limit)``
returning the JSON text of one page (an array of objects).  Records are
returned as JSON text, then parsed with the union of the field names seen,
every field as text, a field absent from a record being NULL.
"""

from __future__ import annotations

import base64
import json
import urllib.parse
import urllib.request

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StringType, StructField, StructType

from hackney.session import ensure_checkpoint_dir

PAGE_SIZE = 1000


class HttpPageFetcher:
    """Fetch ``<url>?$limit=..&$offset=..`` over HTTP(S)."""

    def __init__(self, url: str, timeout: float = 60.0):
        self.url = url
        self.timeout = timeout

    def __call__(self, offset: int, limit: int) -> str:
        sep = "&" if "?" in self.url else "?"
        query = urllib.parse.urlencode({"$limit": limit, "$offset": offset})
        with urllib.request.urlopen(f"{self.url}{sep}{query}", timeout=self.timeout) as resp:
            return resp.read().decode("utf-8")


class FilePageFetcher:
    """Serve pages landed as files named ``<prefix><offset>.json`` in a
    folder (as an API export or a replay of one).  A page past the last one
    reads as empty; a page in range that is missing or unreadable raises."""

    def __init__(self, folder: str, prefix: str = "page_", last_offset: int | None = None):
        self.folder = folder.rstrip("/")
        self.prefix = prefix
        self.last_offset = last_offset

    def __call__(self, offset: int, limit: int) -> str:
        if self.last_offset is not None and offset > self.last_offset:
            return "[]"
        with open(f"{self.folder}/{self.prefix}{offset}.json", encoding="utf-8") as fh:
            return fh.read()


class _Stride(InputPartition):
    def __init__(self, index: int, count: int):
        self.index = index
        self.count = count


class _PagedReader(DataSourceReader):
    def __init__(self, fetcher, limit: int, partitions: int):
        self.fetcher = fetcher
        self.limit = limit
        self.n = partitions

    def partitions(self):
        return [_Stride(i, self.n) for i in range(self.n)]

    def read(self, partition):
        page = partition.index
        while True:
            offset = page * self.limit
            text = self.fetcher(offset, self.limit)
            records = json.loads(text)
            if not isinstance(records, list):
                raise ValueError(f"page at offset {offset} is not a JSON array")
            if not records:
                return
            for position, record in enumerate(records):
                yield (offset + position, json.dumps(record, ensure_ascii=False))
            page += partition.count


class PagedJsonSource(DataSource):
    """Data source ``paged_json``; the fetcher travels pickled in the
    ``fetcher`` option (see :func:`scan_paged_json`)."""

    @classmethod
    def name(cls):
        return "paged_json"

    def schema(self):
        return "record_offset bigint, record string"

    def reader(self, schema):
        fetcher = cloudpickle.loads(base64.b64decode(self.options["fetcher"]))
        return _PagedReader(fetcher, int(self.options.get("limit", PAGE_SIZE)), int(self.options.get("partitions", 8)))


def merge_key_orders(sequences) -> list[str]:
    """One field order consistent with every record's order (ties by name)."""
    after: dict[str, set] = {}
    for seq in sequences:
        for k in seq:
            after.setdefault(k, set())
        for a, b in zip(seq, seq[1:]):
            after[a].add(b)
    indegree = {k: 0 for k in after}
    for followers in after.values():
        for b in followers:
            indegree[b] += 1
    ready = sorted(k for k, d in indegree.items() if d == 0)
    out = []
    while ready:
        k = ready.pop(0)
        out.append(k)
        for b in sorted(after[k]):
            indegree[b] -= 1
            if indegree[b] == 0:
                ready.append(b)
        ready.sort()
    # Inconsistent orders (a cycle) fall back to name order for the rest.
    return out + sorted(k for k in after if k not in out)


def scan_paged_json(spark: SparkSession, fetcher, limit: int = PAGE_SIZE, partitions: int | None = None) -> DataFrame:
    """Read every page of a paged JSON API into a DataFrame of text columns."""
    ensure_checkpoint_dir(spark)
    spark.dataSource.register(PagedJsonSource)
    packed = base64.b64encode(cloudpickle.dumps(fetcher)).decode("ascii")
    n = partitions or spark.sparkContext.defaultParallelism
    raw = (
        spark.read.format("paged_json")
        .option("fetcher", packed)
        .option("limit", limit)
        .option("partitions", n)
        .load()
        .checkpoint(eager=True)
    )
    # Records differ only in which fields they omit, so the distinct key
    # sequences are few (bounded by the record layout, not the data); merging
    # them restores the source's field order.
    sequences = [r[0] for r in raw.select(F.json_object_keys("record").alias("k")).distinct().collect()]
    ordered = merge_key_orders(sequences)
    schema = StructType([StructField(n, StringType()) for n in ordered])
    parsed = raw.select(F.from_json("record", schema, {"primitivesAsString": "true"}).alias("r"))
    return parsed.select("r.*")
