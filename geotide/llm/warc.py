"""A content-addressed web archive: WARC record headers in one table, each payload once in another.

A record is header bytes, an empty line, the payload and two line ends. The archive keeps
the exact header bytes of every record and stores payload bytes once under their SHA-256.
Joining both tables gives back the original records, whose digests are verified.
"""

from __future__ import annotations

from datetime import UTC, datetime
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Equal payloads from this size on are written as revisits of one response.
REVISIT_BYTES = 1000
LINE_END = "\r\n"
#: What a revisit record says about itself: its payload equals that of the record it refers to.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: All characters that some reader takes for the end of a line.
LINE_BREAKS = "\n\v\f\r\x1c\x1d\x1e\x85\u2028\u2029"


def _line(name: str, value: Column) -> Column:
    """A header line, or null if there is no value; line breaks in a value are percent-encoded."""
    for character in LINE_BREAKS:
        value = F.replace(value, F.lit(character), F.lit(quote(character)))
    return F.concat(F.lit(f"{name}: "), value, F.lit(LINE_END))


def _record_id(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))


def write_archive(
    pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", payload: str = "html"
) -> None:
    """Writes a WARC record for each page into ``folder/headers`` and ``folder/payloads``.

    Of equal payloads of at least ``REVISIT_BYTES`` bytes, the page with the largest id is
    the response and the others revisit it; smaller ones are all responses. Null payloads
    are empty, a null url has no target line. Records are dated with the time of this call. Pages without an id are archived with an
    empty id, as responses if no page with an id has their payload.
    """
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).alias("page"), F.col(url).alias("url"), body.alias("payload"))
    digests = rows.select("page", "url", F.length("payload").alias("size"), F.sha2("payload", 256).alias("digest"), F.sha1("payload").alias("sha1"))
    first = digests.groupBy("digest").agg(F.max("page").alias("holder"), F.max("size").alias("shared"))
    placed = digests.join(first, "digest")
    revisit = (F.col("size") >= REVISIT_BYTES) & ~F.coalesce(F.col("page") == F.col("holder"), F.col("holder").isNull())
    header = F.concat(
        F.lit(f"WARC/1.1{LINE_END}"),
        F.when(revisit, F.lit(f"WARC-Type: revisit{LINE_END}")).otherwise(F.lit(f"WARC-Type: response{LINE_END}")),
        _line("WARC-Record-ID", F.coalesce(_record_id(F.col("page")), F.lit("<urn:page:>"))),
        _line("WARC-Date", F.lit(datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))),
        F.coalesce(_line("WARC-Target-URI", F.col("url").cast("string")), F.lit("")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        F.when(revisit, _line("WARC-Refers-To", _record_id(F.col("holder")))).otherwise(F.lit("")),
        F.when(revisit, _line("WARC-Profile", F.lit(REVISIT_PROFILE))).otherwise(F.lit("")),
        _line("Content-Length", F.col("size").cast("string")),
    )
    placed.select("page", "digest", header.cast("binary").alias("header")).write.option("compression", "zstd").parquet(f"{folder}/headers")

    held = F.concat(F.sha2("payload", 256), F.lit(" "), F.coalesce(F.col("page").cast("string"), F.lit("")))
    holders = first.select(F.concat("digest", F.lit(" "), F.coalesce(F.col("holder").cast("string"), F.lit(""))).alias("held"))
    kept = rows.select(held.alias("held"), "payload").join(holders, "held", "leftsemi").dropDuplicates(["held"])
    kept.select(F.sha2("payload", 256).alias("digest"), "payload").write.option("compression", "zstd").parquet(f"{folder}/payloads")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every original record: ``page, header, payload, payload_bytes, payload_digest`` and ``record``, its complete bytes.

    A payload is found by its digest and verified against it; a damaged one raises an error.
    Size and SHA-1 are taken of each stored payload before the join, which then moves no
    payloads if only those are asked for.
    """
    headers = spark.read.parquet(f"{folder}/headers")
    payloads = spark.read.parquet(f"{folder}/payloads")
    intact = F.sha2("payload", 256) == F.col("digest")
    checked = F.when(intact, F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "digest")).cast("binary")
    )
    ends = F.lit(LINE_END).cast("binary")
    stored = payloads.select("digest", checked.alias("payload")).select(
        "*", F.length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest")
    )
    record = F.concat("header", ends, "payload", ends, ends).alias("record")
    return headers.join(stored, "digest").select("page", "header", "payload", "payload_bytes", "payload_digest", record)


def record_fields(records: DataFrame) -> DataFrame:
    """Reads type, digests and references back from the records' own headers and payloads."""
    header = F.decode("header", "UTF-8")
    field = lambda name, value: F.regexp_extract(header, f"{LINE_END}{name}: {value}{LINE_END}", 1)
    refers = field("WARC-Refers-To", "<urn:page:([^\r\n]*)>")
    return records.select(
        F.col("page").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        field("WARC-Type", "([a-z]+)").alias("record_type"),
        F.when(refers != "", refers).cast(records.schema["page"].dataType).alias("refers_to"),
    )
