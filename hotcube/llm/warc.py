"""Write pages as sharded WARC archives, and read them back.

Pages are sorted by id and cut into shards of about equal size by their running
total of bytes.  Archives therefore do not depend on how the ids are spread or how
Spark deals out the rows: the same pages give the same files, byte for byte.
Records are gzip members; a file is rolled once it has reached its compressed size.
Tasks write under temporary names.  Only files of tasks that succeeded are listed
and renamed, and readers open only what the manifest lists, so repeated and lost
attempts leave no trace in the result.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotcube.session import stored

#: Compressed bytes from which a shard goes on in another file.
FILE_BYTES = 256 << 20
#: Payload bytes of a shard: the least, and the most while ``MAX_SHARDS`` shards of that size hold all pages.
SHARD_BYTES, MAX_SHARDS = (4 << 20, 4 << 30), 10_000
#: Shards into which smaller tables are cut, so that many tasks share the work.
USUAL_SHARDS = 64
#: Payload bytes and records that leave a task at once.
BATCH_BYTES, BATCH_RECORDS = 16 << 20, 1000
RECORD = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long"


def digest(payload: bytes) -> str:
    """Base32 SHA-1, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None, sha1: str) -> str:
    """The URI of a page's record: its id and its payload's digest in hexadecimal digits."""
    return f"<urn:page:{page_id}:{sha1}>"


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One uncompressed record: a response, or without its payload a revisit of another page's response."""
    sha1 = hashlib.sha1(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {record_id(page_id, sha1.hexdigest())}", f"WARC-Date: {date}", f"WARC-Target-URI: {uri}"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {record_id(refers_to, sha1.hexdigest())}"]
    lines += [f"WARC-Payload-Digest: sha1:{base64.b32encode(sha1.digest()).decode()}", f"WARC-Block-Digest: sha1:{digest(block)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def repeats(pages: DataFrame) -> DataFrame:
    """``page_id, sha1, refers_to`` of pages whose payload another page with a larger id has too.

    ``pages`` holds ``page_id, sha1``.  Only ids and digests are joined.
    """
    kept = pages.groupBy("sha1").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1 and refers_to is not null")
    return pages.join(kept, "sha1").where(~F.col("page_id").eqNullSafe(F.col("refers_to"))).select("page_id", "sha1", "refers_to").distinct()


def shard_starts(pages: DataFrame, shard_bytes: int | None = None) -> list[int]:
    """The first page id of every shard, at most ``MAX_SHARDS`` of them.

    ``pages`` holds ``page_id, size``.  Ids are sorted over all tasks.  Each adds up
    its own sizes, and the totals of the tasks before it are added.
    """
    ids = pages.where("page_id is not null").groupBy("page_id").agg(F.sum("size").alias("size"))
    ids = stored(ids.orderBy("page_id").withColumn("task", F.spark_partition_id()))
    tasks = ids.groupBy("task").agg(F.sum("size").alias("held"))
    total = tasks.agg(F.coalesce(F.sum("held"), F.lit(0))).first()[0]
    least, most = SHARD_BYTES
    limit = max(shard_bytes or max(least, min(total // USUAL_SHARDS, most)), -(-total // MAX_SHARDS), 1)
    earlier = tasks.select("task", (F.sum("held").over(Window.orderBy("task")) - F.col("held")).alias("earlier"))
    within = F.sum("size").over(Window.partitionBy("task").orderBy("page_id")) - F.col("size")
    shard = F.floor((F.col("earlier") + F.col("within")) / limit).alias("shard")
    firsts = ids.withColumn("within", within).join(earlier, "task").groupBy(shard).agg(F.min("page_id").alias("start"))
    return sorted(r["start"] for r in firsts.collect())


def write_archives(pages: DataFrame, folder: str, shard_bytes: int | None = None, file_bytes: int = FILE_BYTES, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every row of ``pages`` (``page_id, url, html``) into a new ``folder``, and return its manifest.

    Null html is an empty payload.  Of equal payloads the one with the largest id
    is a response and the others refer to it; rows that repeat that id are
    responses too.  Null ids come first.  The folder must be one that all
    executors reach.  ``shard_bytes`` of payload make a shard; by default the size
    of the table decides.  The manifest holds ``file, bytes, records``.
    """
    spark = pages.sparkSession
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("sha1", F.sha1("html"))
    # What a revisit refers to travels as a row of its own just before the page's, so that payloads are shuffled once.
    facts = stored(rows.select("page_id", "sha1", F.octet_length("html").cast("long").alias("size")))
    tagged = repeats(facts.select("page_id", "sha1")).withColumn("url", F.lit(None).cast("string")).withColumn("html", F.lit(None).cast("string"))
    tagged = tagged.unionByName(rows.withColumn("refers_to", F.lit(None).cast("long")))
    edges = sorted({float(start) for start in shard_starts(facts, shard_bytes)}) or [0.0]
    cut = Bucketizer(splits=[-float("inf"), *edges, float("inf")], inputCol="_place", outputCol="_shard", handleInvalid="keep")
    tagged = cut.transform(tagged.withColumn("_place", F.col("page_id").cast("double")))
    shard = F.when(F.col("page_id").isNull(), 0).otherwise(F.col("_shard")).cast("long")
    tagged = tagged.withColumn("shard", shard).drop("_place", "_shard").repartition("shard").sortWithinPartitions("shard", "page_id", "sha1", F.col("html").isNotNull(), "url")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{root}/tmp", recursive=True)
        out, now, part, size, records, refers = None, None, 0, 0, 0, None
        done: list[tuple[str, str, int, int]] = []

        def close() -> None:
            if out:
                out.close()
                done[-1] = (*done[-1][:2], size, records)

        for batch in batches:
            for row in batch.to_pylist():
                if row["html"] is None:
                    refers = (row["page_id"], row["sha1"], row["refers_to"])
                    continue
                if row["shard"] != now or size >= file_bytes:
                    close()
                    part = part + 1 if row["shard"] == now else 0
                    now, size, records = row["shard"], 0, 0
                    name = f"pages-{now:08d}-{part:04d}.warc.gz"
                    done.append((name, f"{name}.{uuid.uuid4().hex}", 0, 0))
                    out = store.open_output_stream(f"{root}/tmp/{done[-1][1]}", compression=None)
                target = refers[2] if refers and refers[:2] == (row["page_id"], row["sha1"]) else None
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                member = packer.compress(warc_record(row["page_id"], row["url"], row["html"].encode(), target, date)) + packer.flush()
                out.write(member)
                size, records = size + len(member), records + 1
        close()
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(list(c)) for c in zip(*done)], ["file", "written", "bytes", "records"])

    def renamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                source = f"{root}/tmp/{row['written']}"
                if store.get_file_info(source).type != fs.FileType.NotFound:  # else an earlier attempt has moved it
                    store.move(source, f"{root}/{row['file']}")
            yield batch.select(["file", "bytes", "records"])

    schema = "file string, written string, bytes long, records long"
    tagged.mapInArrow(written, schema).write.parquet(f"{folder}/written")
    spark.read.schema(schema).parquet(f"{folder}/written").mapInArrow(renamed, "file string, bytes long, records long").write.parquet(f"{folder}/manifest")
    return manifest(spark, folder)


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The committed archives of a folder."""
    return spark.read.schema("file string, bytes long, records long").parquet(f"{folder}/manifest")


def parsed(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an uncompressed archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """A row for every record of a folder's archives, with its ``payload`` unless ``payloads`` is off.

    ``payload_digest`` and ``payload_bytes`` describe the full payload, for revisits
    the one referred to; a response whose payload does not match its digest fails.
    """
    files = manifest(spark, folder)
    names = ["record_id", "record_type", "target_uri", "refers_to", "payload_digest", "payload_bytes"] + ["payload"] * payloads
    types = [pa.string()] * 5 + [pa.int64()] + [pa.binary()] * payloads

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*rows), types)], names)

        for name in (n for b in batches for n in b.column(0).to_pylist()):
            rows, held = [], 0
            with store.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                for headers, block in parsed(stream):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    stated = headers["warc-payload-digest"].removeprefix("sha1:")
                    kind = headers["warc-type"]
                    if kind == "response" and digest(payload) != stated:
                        raise ValueError(f"{name}: {headers['warc-record-id']} does not match its digest")
                    size = int(re.search(rb"(?i)content-length: *(\d+)", http)[1])
                    rows.append((headers["warc-record-id"], kind, headers["warc-target-uri"], headers.get("warc-refers-to"), stated, size, *([payload] * payloads)))
                    held += len(payload) * payloads
                    if held > BATCH_BYTES or len(rows) >= BATCH_RECORDS:
                        yield batch(rows)
                        rows, held = [], 0
            if rows:
                yield batch(rows)

    spread = files.select("file").repartition(max(1, files.count()))
    return spread.mapInArrow(records, RECORD + ", payload binary" * payloads)
