"""Write web pages to WARC archives and read them back.

The same pages always give the same archives. Pages are sorted by id in ranges whose
boundaries follow from the ids alone; each range is written as files that end at a given
compressed size. Headers and digests are made anew from the payload. Payloads that repeat
an earlier page's become short revisit records that refer to it.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscore.llm.common import ensure_checkpoints, range_bounds, storage

REVISIT_BYTES = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
FILES = "name string, final string, n_records long, n_bytes long"


def record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}:{digest}')}>"


def record(page: dict, date: str) -> bytes:
    """One WARC record; ``page`` has page_id, url, html (null for a revisit), digest, n_bytes, refers_to."""
    revisit = page["refers_to"] is not None
    block = HTTP_HEAD.format(page["n_bytes"]).encode() + (b"" if revisit else page["html"] or b"")
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": "".join(c if c.isprintable() and c != " " else f"%{ord(c):02X}" for c in page["url"] or ""),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        "Page-Id": "" if page["page_id"] is None else page["page_id"],
    }
    if revisit:
        head |= {"WARC-Profile": PROFILE, "WARC-Refers-To": record_id(page["refers_to"], page["digest"])}
        head["Refers-To-Page-Id"] = page["refers_to"]
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in head.items()), "\r\n"]).encode() + block + b"\r\n\r\n"


def place_pages(pages: DataFrame) -> DataFrame:
    """Pages with digest and size, and a marker row without html for each that repeats an earlier payload.

    A marker names the page that its own ``refers_to``. It is found from ids and digests
    alone, and only digests that occur more than once take part, so a payload that a third of
    all pages share costs one row on the small side; no html is moved for it.
    """
    full = pages.select(
        F.col("page_id").cast("long"),
        "url",
        "html",
        F.sha2(F.coalesce("html", F.lit("")), 256).alias("digest"),
        F.coalesce(F.octet_length("html"), F.lit(0)).cast("long").alias("n_bytes"),
        F.lit(None).cast("long").alias("refers_to"),
    )
    long = full.where(F.col("n_bytes") >= REVISIT_BYTES).select("page_id", "digest")
    first = long.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    markers = long.join(first, "digest").where("page_id != refers_to").select("page_id", "digest", "refers_to").distinct()
    return full.unionByName(markers, allowMissingColumns=True)


def write_archives(
    pages: DataFrame,
    folder: str,
    shard_bytes: int = 64 << 20,
    file_bytes: int = 64 << 20,
    date: str = "2026-01-01T00:00:00Z",
) -> None:
    """Write ``page_id, url, html`` as gzipped WARC files into a new shared folder.

    Equal payloads of at least 100 bytes: the smallest page_id is the response, pages with
    other ids revisit it. A null page counts as empty; a null id sorts first and is never
    a revisit. Tasks write under temporary names and report their files; once all have
    ended, the reported files get their final names, and the table ``manifest`` completes
    the archive. Files of attempts that failed keep temporary names and no reader sees them.
    """
    ensure_checkpoints(pages.sparkSession)
    bounds = range_bounds(pages, "page_id", F.octet_length("html"), shard_bytes)

    @F.pandas_udf("int")
    def shard_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.where(ids.isna(), 0, np.searchsorted(bounds, ids.fillna(0), "right")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = storage(folder)
        out, done, number, last_shard, marked = None, [], 0, None, {}

        def close() -> None:
            out.close()
            done.append((name, final, records, size))

        for batch in batches:
            pages_here = batch.set_column(batch.schema.get_field_index("html"), "html", batch.column("html").cast(pa.binary()))
            for page in pages_here.to_pylist():
                if page["refers_to"] is not None:  # a marker; the page itself follows
                    marked = {key: first for key, first in marked.items() if key[0] == page["page_id"]}
                    marked[page["page_id"], page["digest"]] = page["refers_to"]
                    continue
                page["refers_to"] = marked.get((page["page_id"], page["digest"]))
                if out and (size >= file_bytes or page["shard"] != last_shard):
                    close()
                    out = None
                if not out:
                    number = 0 if page["shard"] != last_shard else number + 1
                    last_shard = page["shard"]
                    name, final = f"temporary-{uuid.uuid4().hex}", f"pages-{last_shard:06d}-{number:05d}.warc.gz"
                    out, records, size = system.open_output_stream(f"{root}/{name}", compression=None), 0, 0
                packed = gzip.compress(record(page, date), 6, mtime=0)
                out.write(packed)
                records, size = records + 1, size + len(packed)
        if out:
            close()
        if done:
            columns = [list(c) for c in zip(*done, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["name", "final", "n_records", "n_bytes"])

    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = storage(folder)
        for batch in batches:
            for file in batch.to_pylist():
                if system.get_file_info(f"{root}/{file['name']}").type.name == "File":  # else an earlier attempt did it
                    system.move(f"{root}/{file['name']}", f"{root}/{file['final']}")
            yield batch

    system, root = storage(folder)
    system.create_dir(root, recursive=True)
    placed = place_pages(pages).withColumn("shard", shard_of("page_id"))
    shards = placed.repartitionById(len(bounds) + 1, "shard").sortWithinPartitions("page_id", F.col("refers_to").isNull(), "url", "digest")
    written = shards.mapInArrow(write, FILES).checkpoint()
    renamed = written.mapInArrow(rename, FILES).drop("name").checkpoint()  # in as many tasks as wrote
    renamed.coalesce(1).write.parquet(f"{folder}/manifest")


def parse_records(stream: gzip.GzipFile) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, payload) of each record in turn; a response's size and digest are computed anew and must equal its headers."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        head = {}
        while (line := stream.readline().rstrip(b"\r\n")) != b"":
            name, _, value = line.decode().partition(": ")
            head[name] = value
        block = stream.read(int(head["Content-Length"]))
        if f"sha256:{hashlib.sha256(block).hexdigest()}" != head["WARC-Block-Digest"]:
            raise ValueError(f"damaged record {head['WARC-Record-ID']}")
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        head["Payload-Bytes"] = http.rpartition(b": ")[2].decode()
        if head["WARC-Type"] == "response":
            found = {"Payload-Bytes": str(len(payload)), "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}"}
            if head | found != head:
                raise ValueError(f"payload of record {head['WARC-Record-ID']} is not the one its headers describe")
        yield head, payload


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """One row per record: page_id, url, payload_bytes, payload_digest, record_type, refers_to[, payload].

    Every block and every response's payload is checked against its digest; a revisit's size and digest are those of
    the payload it repeats, and its own payload is empty.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = storage(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with system.open_input_stream(f"{root}/{name}", compression=None) as file, gzip.GzipFile(fileobj=file) as stream:
                    rows, held = [], 0
                    for head, payload in parse_records(stream):
                        rows.append(row_of(head, payload))
                        held += len(payload)
                        if held > 8 << 20 or len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    def row_of(head: dict[str, str], payload: bytes) -> dict:
        number = lambda name: int(head[name]) if head.get(name) else None
        row = {
            "page_id": number("Page-Id"),
            "url": head["WARC-Target-URI"],
            "payload_bytes": number("Payload-Bytes"),
            "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha256:"),
            "record_type": head["WARC-Type"],
            "refers_to": number("Refers-To-Page-Id"),
        }
        return row | ({"payload": payload} if with_payload else {})

    kinds = {"page_id": pa.int64(), "url": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string()}
    kinds |= {"record_type": pa.string(), "refers_to": pa.int64()} | ({"payload": pa.binary()} if with_payload else {})
    schema = pa.schema(kinds)
    ddl = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    files = spark.read.parquet(f"{folder}/manifest").select("final")
    return files.repartition(spark.sparkContext.defaultParallelism).mapInArrow(read, ddl + ", payload binary" * with_payload)
