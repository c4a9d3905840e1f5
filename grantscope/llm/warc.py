"""WARC archives that store each payload once.

Payload digests are shuffled without the payloads.  Of the records that share
a payload one is the original response; the others become revisit records that
refer to it and carry no payload.  Archives are written and read by Spark, so
they can lie in any store that Spark reaches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.plans.materialize import materialize, shared_folder

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
END_OF_LINE = "\r\n"
END_OF_RECORD = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes of records in one archive, on average and before compression.
ARCHIVE_BYTES = 16 << 20
CAPTURED_AT = "2024-01-01T00:00:00Z"


def payload_digest(payload: Column) -> Column:
    """Base32 SHA-1 of a text's UTF-8 bytes."""
    hexed = F.sha1(payload.cast("binary"))
    letters = []
    for at in range(0, 40, 5):  # five hex digits are four base32 letters
        number = F.conv(F.substring(hexed, at + 1, 5), 16, 10).cast("int")
        letters += [F.substring(F.lit(BASE32), F.shiftright(number, shift).bitwiseAND(31) + 1, F.lit(1)) for shift in (15, 10, 5, 0)]
    return F.concat(*letters)


def resolve_revisits(headers: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``headers(page_id, payload_digest, payload_bytes)`` with ``refers_to``.

    That is the record with the largest page_id among those with the same payload, and null for that record
    itself and for payloads under ``least_bytes``.
    """
    originals = headers.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest").agg(F.max("page_id").alias("original"))
    joined = headers.join(originals.where(F.col("original").isNotNull()), "payload_digest", "left")
    revisit = (F.col("payload_bytes") >= least_bytes) & (F.col("page_id") < F.col("original"))
    return joined.select("page_id", "payload_digest", "payload_bytes", F.when(revisit, F.col("original")).alias("refers_to"))


def _uri(page_id: Column) -> Column:
    digest = F.md5(page_id.cast("string"))
    parts = [F.substring(digest, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def warc_record(captured_at: str = CAPTURED_AT) -> Column:
    """One record, without the empty lines that end it, from columns of ``pages`` and ``resolve_revisits``."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{END_OF_LINE}Content-Type: text/html; charset=utf-8{END_OF_LINE}Content-Length: "),
        F.col("payload_bytes").cast("string"),
        F.lit(END_OF_RECORD),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    line = lambda name, value: F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value))
    lines = [
        F.lit("WARC/1.1"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", _uri(F.col("page_id"))),
        line("WARC-Date", F.lit(captured_at)),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {PROFILE}{END_OF_LINE}WARC-Refers-To: "), _uri(F.col("refers_to")))),
        line("X-Page-ID", F.col("page_id").cast("string")),
        line("X-Refers-To-Page-ID", F.col("refers_to").cast("string")),
        F.lit("Content-Type: application/http; msgtype=response"),
        line("Content-Length", F.octet_length(block).cast("string")),
    ]
    return F.concat(F.concat_ws(END_OF_LINE, *lines), F.lit(END_OF_RECORD), block)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write ``pages(page_id, url, html)`` as gzipped WARC files of about ``archive_bytes`` each.

    A null html is an empty payload, a null url leaves out that header, and rows without a page_id are
    responses.  Other columns are ignored.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    headers = materialize(
        pages.select("page_id", payload_digest(payload).alias("payload_digest"), F.octet_length(payload).cast("long").alias("payload_bytes"))
    )
    archives = int((headers.agg(F.sum("payload_bytes")).first()[0] or 0) // archive_bytes) + 1
    told = resolve_revisits(headers.where(F.col("page_id").isNotNull()).dropDuplicates(["page_id", "payload_digest"]), least_bytes)
    known = told.select(F.col("page_id").alias("_page"), F.col("payload_digest").alias("_digest"), "refers_to")
    own = pages.select("page_id", "url", payload.alias("payload"))
    own = own.select("*", payload_digest(F.col("payload")).alias("payload_digest"), F.octet_length("payload").alias("payload_bytes"))
    own = own.repartition(archives, "page_id", "payload_digest")  # the join keeps this partitioning, so payloads move once
    records = own.join(known, (own["page_id"] == known["_page"]) & (own["payload_digest"] == known["_digest"]), "left")
    records.select(warc_record().alias("value")).write.option("lineSep", END_OF_RECORD).option("compression", "gzip").text(folder)


FIELD = re.compile(rb"\r\n([A-Za-z-]+): ([^\r\n]*)")


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an uncompressed WARC file."""
    at = 0
    while at < len(content):
        split = content.index(b"\r\n\r\n", at)
        fields = {k.decode(): v.decode() for k, v in FIELD.findall(content, at, split)}
        stop = split + 4 + int(fields["Content-Length"])
        yield fields, content[split + 4 : stop]
        at = stop + 4


def read_archives(spark, folder: str) -> DataFrame:
    """Records of the archives below ``folder``.

    ``(page_id, url, payload, payload_digest, record_type, refers_to)``; a revisit's payload is null.
    """
    import gzip

    names = ["page_id", "url", "payload", "payload_digest", "record_type", "refers_to"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows: list[tuple] = []
                size = 0
                for fields, block in parse_archive(gzip.decompress(content.as_py())):
                    number = lambda name: int(fields[name]) if name in fields else None
                    payload = block.split(b"\r\n\r\n", 1)[1] if fields["WARC-Type"] == "response" else None
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    rows.append((number("X-Page-ID"), fields.get("WARC-Target-URI"), payload, digest, fields["WARC-Type"], number("X-Refers-To-Page-ID")))
                    size += len(block)
                    if size > 4 << 20:
                        yield batch_of(rows)
                        rows, size = [], 0
                yield batch_of(rows)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.string(), pa.binary(), pa.string(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    return files.mapInArrow(read, "page_id long, url string, payload binary, payload_digest string, record_type string, refers_to long")


def archived_pages(spark, tables_dir: str) -> DataFrame:
    """Archive the ``pages`` table and tell, from the archives, how each page is stored.

    The payload of a revisit is that of the response it refers to.
    """
    folder = shared_folder(spark)
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    records = materialize(read_archives(spark, folder).select("page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"))
    responses = records.where(F.col("record_type") == "response")  # a page that is repeated has several
    originals = responses.groupBy(F.col("page_id").alias("of"), F.col("payload_digest").alias("held")).agg(F.max("payload_bytes").alias("original_bytes"))
    return records.join(originals, (F.col("refers_to") == F.col("of")) & (F.col("payload_digest") == F.col("held")), "left").select(
        "page_id", F.coalesce("payload_bytes", "original_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )
