"""Write web pages to WARC archives, and read archives of any size in parallel.

The reader needs no index. Each task scans a byte range for the gzip magic number, validates a
candidate offset by decoding it, and reads the records that start inside its range.

Executors open the archives through Arrow's file systems, so they can be stored on a shared mount,
HDFS, S3 or GCS.
"""

import math
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetlake.llm.warc_format import (
    WarcArchive,
    WarcRecord,
    serialize_header,
    build_gzip_member,
    parse_header,
)
from fleetlake.llm.workers import ship_package
from fleetlake.sources import files
from fleetlake.sources.workspace import Workspace

SUFFIX = ".warc.gz"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# WARC extension fields for a page's id and, in a revisit record, the id of the original page.
PAGE_ID = "page-id"
REFERS_TO_PAGE_ID = "refers-to-page-id"

_RECORD_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("offset", pa.int64()),
        ("record_type", pa.string()),
        ("url", pa.string()),
        ("fields", pa.map_(pa.string(), pa.string())),
        ("http_fields", pa.map_(pa.string(), pa.string())),
        ("payload", pa.binary()),
    ]
)
_BATCH_BYTES = 8 << 20


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    *,
    min_revisit_bytes: int = 100,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
) -> int:
    """Write one record per row to a new ``output_dir``, one archive per task; return the count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response and the others as revisits, which refer to it instead of repeating the
    payload. Rows with that same id or a null id are also responses. Text is stored as UTF-8, a
    null payload as an empty one, and a null URL as ``about:blank``. Other columns are ignored.

    Each archive is written to a temporary file and renamed once complete, so a retried task
    overwrites its own output.
    """
    spark = pages.sparkSession
    if files.exists(spark, output_dir):
        raise FileExistsError(f"{output_dir} exists already")
    ship_package(spark)
    files.make_dirs(spark, output_dir)
    qualified_dir = files.qualify_path(spark, output_dir)
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    url = F.coalesce(F.col(url_col).cast("string"), F.lit("about:blank"))
    hashed_pages = pages.select(
        F.struct(F.col(id_col).alias("id"), url.alias("url")).alias("page"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    originals = (
        hashed_pages.where(
            F.col("page.id").isNotNull() & (F.length("payload") >= min_revisit_bytes)
        )
        .groupBy("digest")
        .agg(F.min("page").alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    with Workspace(spark) as workspace:
        refers_to = F.when(F.col("page.id") > F.col("original.id"), F.col("original"))
        records = hashed_pages.join(
            workspace.store(originals), "digest", "left"
        ).select("page", "payload", "digest", refers_to.alias("original"))
        row_counts = records.mapInArrow(
            lambda batches: _write_archive(batches, qualified_dir, date), "rows long"
        )
        return row_counts.agg(F.sum("rows")).first()[0] or 0


def read_warc(
    spark: SparkSession, input_dir: str, split_bytes: int | None = None
) -> DataFrame:
    """Read the archives in ``input_dir``, one row per record. A corrupt archive fails the job.

    The columns are ``path``, ``offset``, ``record_type``, ``url``, the maps ``fields`` and
    ``http_fields`` with lowercase keys, and ``payload``: the raw HTTP body, or the whole block if
    it is not an HTTP message. ``split_bytes`` defaults to ``spark.sql.files.maxPartitionBytes``.
    """
    ship_package(spark)
    split_bytes = (
        split_bytes
        or spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(input_dir)
    )
    archives = listing.select("path", "length").where(F.col("length") > 0)
    total_bytes = archives.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        math.ceil(total_bytes / split_bytes), spark.sparkContext.defaultParallelism
    )
    start_offsets = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    splits = archives.select(
        "path", F.explode(start_offsets).alias("start")
    ).repartition(num_partitions)

    def read_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_range(
                row["path"], row["start"], row["start"] + split_bytes
            )

    return splits.mapInArrow(read_splits, from_arrow_schema(_RECORD_SCHEMA))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload from a response with the same digest, or null if none exists."""
    digest = F.col("fields")["warc-payload-digest"]
    record_type = F.col("record_type")
    responses = records.where(record_type == "response").select(
        digest.alias("digest"), "payload"
    )
    payloads = responses.dropDuplicates(["digest"]).hint("rebalance")
    revisits = (
        records.where(record_type == "revisit")
        .drop("payload")
        .withColumn("digest", digest)
    )
    resolved = revisits.join(payloads, "digest", "left").drop("digest")
    return records.where(record_type != "revisit").unionByName(resolved)


def _write_archive(
    batches: Iterable[pa.RecordBatch], output_dir: str, date: str
) -> Iterator[pa.RecordBatch]:
    rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
    if (first_row := next(rows, None)) is None:
        return
    filename = f"part-{TaskContext.get().partitionId():06d}{SUFFIX}"
    filesystem, path = _resolve_filesystem(files.join_path(output_dir, filename))
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    count = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as archive:
        for row in chain([first_row], rows):
            archive.write(_serialize_page_record(date=date, **row))
            count += 1
    filesystem.move(temp_path, path)
    yield pa.record_batch({"rows": [count]})


def _serialize_page_record(
    page: dict, payload: bytes, digest: str, original: dict | None, date: str
) -> bytes:
    def build_record_id(page_ref: dict) -> str:
        name = f"{page_ref['url']} {page_ref['id']} {digest} {date}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    def escape_uri(page_ref: dict) -> str:
        return re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page_ref["url"]
        )

    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": escape_uri(page),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID: page["id"],
    }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_header = serialize_header("HTTP/1.1 200 OK", http_fields)
    if not original:
        return build_gzip_member(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id(original),
        "WARC-Refers-To-Target-URI": escape_uri(original),
        "WARC-Refers-To-Date": date,
        REFERS_TO_PAGE_ID: original["id"],
    }
    return build_gzip_member(fields | revisit_fields, http_header)


def _read_range(path: str, start: int, end: int) -> Iterator[pa.RecordBatch]:
    filesystem, fs_path = _resolve_filesystem(path)
    rows, buffered_bytes = [], 0
    with filesystem.open_input_file(fs_path) as file:
        for record in WarcArchive(file, path).records(start, end):
            rows.append(_record_to_row(path, record))
            buffered_bytes += len(record.block) + record.end - record.start
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(path: str, record: WarcRecord) -> dict:
    is_http = record.fields.get("content-type", "").startswith("application/http")
    http_fields, payload = parse_header(record.block) if is_http else ({}, record.block)
    return {
        "path": path,
        "offset": record.start,
        "record_type": record.fields["warc-type"],
        "url": record.fields.get("warc-target-uri"),
        "fields": record.fields,
        "http_fields": http_fields,
        "payload": payload,
    }


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path, adding the URI escapes that Hadoop paths omit."""
    return FileSystem.from_uri(quote(path, safe="/:@"))
