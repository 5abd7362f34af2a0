"""Web archives: write pages as WARC records, merge their indexes, read them back.

Each task writes one archive of gzip members, one record each, and a capture run:
an index of its records, sorted by URL key and time. The runs are then merged
into one globally ordered index. Ranges of keys are dealt to the tasks, and each
task merges its slices of all runs with a loser tree, as an external sort does.

A page whose payload equals that of another page, with at least
``revisit_bytes`` bytes, is stored as a revisit of the one with the smallest id.
A null payload is empty. Rows with a null id are always stored in full; rows that
repeat both id and payload are all stored like the first of them.

Archives go to any file system that ``pyarrow`` opens by URI, which must be shared
by all machines. A task that runs again writes a new file; only files that the
index names belong to the archive.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketeer.session import checkpointed

INDEX = "url_key string, captured_at string, page_id long, url string, file string, at long, size long"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: str | None) -> str:
    """Sorts pages of a site together: ``com,example,www)/path?query``; a URL without host stays as it is."""
    try:
        parts = urlsplit(url or "")
        host = parts.hostname or ""
    except ValueError:
        host = ""
    if not host:
        return url or ""
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + ("?" + parts.query if parts.query else "")


def _one_line(value: str) -> str:
    return " ".join(value.split())


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
           captured_at: str) -> bytes:
    """One gzip member. A revisit keeps the HTTP headers, and so the payload's length, without the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    revisit = refers_to is not None
    block = http if revisit else http + payload
    headers = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
               f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {captured_at}",
               f"WARC-Target-URI: {_one_line(url or '')}", f"WARC-Payload-Digest: sha256:{digest}"]
    if revisit:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT}"]
    headers += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(headers).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n",
                         compresslevel=4, mtime=0)


def parse_record(data: bytes) -> dict:
    """The fields of a record; ``payload`` is None for a revisit."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    number = lambda name: int(fields[name][10:-1]) if fields.get(name, "<urn:page:>") != "<urn:page:>" else None
    revisit = fields["WARC-Type"] == "revisit"
    return {"page_id": number("WARC-Record-ID"), "record_type": fields["WARC-Type"],
            "refers_to": number("WARC-Refers-To"), "digest": fields["WARC-Payload-Digest"].split(":")[1],
            "payload_bytes": length, "payload": None if revisit else payload}


def read_members(file, chunk: int = 1 << 20) -> Iterator[tuple[int, bytes]]:
    """``(offset, content)`` of every gzip member of an open archive, one at a time."""
    data, start = file.read(chunk), 0
    while data:
        unpacker, out = zlib.decompressobj(31), []
        offset = start
        while True:
            out.append(unpacker.decompress(data))
            start += len(data) - len(unpacker.unused_data)
            if unpacker.eof:
                data = unpacker.unused_data or file.read(chunk)
                break
            data = file.read(chunk)
            if not data:
                raise EOFError(f"the record at {offset} is cut off")
        yield offset, b"".join(out)


class LoserTree:
    """Merges sorted runs: each inner node keeps the loser of its match, so a step costs one path."""

    def __init__(self, runs: list[Iterator]):
        self.runs = [iter(r) for r in runs]
        self.heads = [next(r, None) for r in self.runs]
        self.losers = [-1] * len(runs)
        self.winner = self._play(1) if runs else -1

    def _beats(self, a: int, b: int) -> bool:
        """An ended run loses against all others; equal entries keep the order of the runs."""
        x, y = self.heads[a], self.heads[b]
        return y is None or x is not None and (x, a) < (y, b)

    def _play(self, node: int) -> int:
        if node >= len(self.runs):
            return node - len(self.runs)
        a, b = self._play(2 * node), self._play(2 * node + 1)
        winner, self.losers[node] = (a, b) if self._beats(a, b) else (b, a)
        return winner

    def __iter__(self):
        while self.winner >= 0 and self.heads[self.winner] is not None:
            run = self.winner
            yield self.heads[run]
            self.heads[run] = next(self.runs[run], None)
            node = (run + len(self.runs)) // 2
            while node:
                if self._beats(self.losers[node], run):
                    self.losers[node], run = run, self.losers[node]
                node //= 2
            self.winner = run


def _order(entry: tuple) -> tuple:
    """The place of a capture in the index: URL key, time, page; rows without a page id first."""
    return entry[0], entry[1], entry[2] is not None, entry[2] or 0, entry[4], entry[5]


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", captured_at: str | None = None,
                   revisit_bytes: int = 100) -> DataFrame:
    """Write all pages below ``folder``; returns the capture runs, one sorted run per partition.

    ``captured_at`` is the time of all captures (now, if not given), written as in ``2026-01-31T12:00:00Z``.
    """
    captured_at = captured_at or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    source = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                          F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"))
    source = source.withColumn("digest", F.sha2("payload", 256))
    large = source.where((F.octet_length("payload") >= revisit_bytes) & F.col("page_id").isNotNull()) \
        .select("page_id", "digest")
    first = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")) \
        .where("last > refers_to").drop("last")
    revisits = large.join(first, "digest").where("page_id > refers_to").distinct()
    planned = source.join(revisits, ["page_id", "digest"], "left")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        name, run, at = f"pages-{uuid.uuid4().hex}.warc.gz", [], 0
        file = None
        for batch in batches:
            columns = [batch.column(c) for c in ("page_id", "url", "payload", "digest", "refers_to")]
            for row in zip(*columns):
                page_id, url, payload, digest, refers_to = (x.as_py() for x in row)
                if file is None:
                    store.create_dir(base, recursive=True)
                    file = store.open_output_stream(f"{base}/{name}", compression=None)
                data = record(page_id, url, payload, digest, refers_to, captured_at)
                file.write(data)
                run.append((url_key(url), captured_at, page_id, url, name, at, len(data)))
                at += len(data)
        if file is not None:
            file.close()
            yield _index_batch(sorted(run, key=_order))

    return checkpointed(planned.mapInArrow(written, INDEX))


def _index_batch(entries: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()]
    columns = zip(*entries) if entries else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)],
                                      names=[c.split()[0] for c in INDEX.split(", ")])


def merge_runs(runs: DataFrame) -> DataFrame:
    """The capture runs as one index in global order of URL key, time and page.

    The result's partitions follow each other in this order.
    """
    ranged = runs.repartitionByRange("url_key", "captured_at", "page_id", "file", "at")

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices: dict[str, list[tuple]] = {}
        for batch in batches:
            for entry in zip(*(c.to_pylist() for c in batch.columns)):
                slices.setdefault(entry[4], []).append((_order(entry), entry))
        portion = []
        for _, entry in LoserTree([iter(slices[name]) for name in sorted(slices)]):
            portion.append(entry)
            if len(portion) == 10_000:
                yield _index_batch(portion)
                portion = []
        yield _index_batch(portion)

    return ranged.mapInArrow(merged, INDEX)


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Every record the index names: ``file, at, page_id, payload_bytes, payload_digest, record_type,
    refers_to, intact``.

    ``intact`` tells whether a stored payload still has the length and digest its record states.
    """
    # a list of names is small, but what it stands for is not: dealing them out one by one keeps the files apart
    files = checkpointed(index.select("file").distinct())
    files = files.repartition(max(files.count(), 1))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows = []
                with store.open_input_stream(f"{base}/{name}", compression=None) as file:
                    for at, data in read_members(file):
                        r = parse_record(data)
                        payload, digest, length = r["payload"], r["digest"], r["payload_bytes"]
                        if payload is not None:
                            digest, length = hashlib.sha256(payload).hexdigest(), len(payload)
                        rows.append({"file": name, "at": at, "page_id": r["page_id"], "payload_bytes": length,
                                     "payload_digest": digest, "record_type": r["record_type"],
                                     "refers_to": r["refers_to"],
                                     "intact": (digest, length) == (r["digest"], r["payload_bytes"])})
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("file", pa.string()), ("at", pa.int64()), ("page_id", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("intact", pa.bool_())])
    return files.mapInArrow(read, "file string, at long, page_id long, payload_bytes long, payload_digest string, "
                                  "record_type string, refers_to long, intact boolean")


def archive_history(pages: DataFrame, folder: str, **options) -> DataFrame:
    """Write the pages, merge the runs and read all records back.

    ``place`` ascends in the order of the merged index, with gaps: sorted by it, the captures of a URL follow
    each other by time.
    """
    index = merge_runs(write_archives(pages, folder, **options))
    index = checkpointed(index.withColumn("place", F.monotonically_increasing_id()))
    records = read_archives(index, folder)
    return (index.select("url_key", "captured_at", "url", "file", "at", "size", "place")
            .join(records, ["file", "at"]))
