"""WARC archives: writing them without repeated payloads, and reading them back."""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.batches import prepare, saved, sized

END = "\r\n\r\n"  # ends a header, and a record
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_SCHEMA = "record_id string, type string, url string, refers_to string, payload binary"
OUT_BYTES = 16 << 20


def find_revisits(headers: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """``id`` and ``refers_to`` of each record whose payload another record has with a larger id.

    ``headers`` has id, digest and bytes. Only these small columns are shuffled by digest. The
    largest id per payload is found with partial sums, so a payload that a third of all records
    share costs one row per task. Payloads under ``min_bytes`` are never revisits.
    """
    originals = saved(headers.where(F.col("bytes") >= min_bytes).groupBy("digest", "bytes")
                      .agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return headers.join(originals, ["digest", "bytes"]).where("id < refers_to").select("id", "refers_to")


def _field(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def write_archive(records: DataFrame, path: str, min_bytes: int = 1000, records_per_file: int = 10_000) -> None:
    """Write ``records`` (id, url, payload text) as gzipped WARC files below the new folder ``path``.

    Of records with equal payloads of at least ``min_bytes`` bytes that with the largest id
    is a response and the others are revisit records without payload. All headers are new:
    record ids come from ``id``, so that a task that runs again writes the same ones. A null
    payload counts as empty; line breaks in a url are percent-encoded. Repeated rows give repeated
    records; one with a null id is always a response.
    """
    body = records.select(F.col("id").cast("long").alias("id"), F.coalesce(F.col("url"), F.lit("")).alias("url"),
                          F.coalesce(F.col("payload").cast("string"), F.lit("")).alias("payload"))
    body = body.withColumns({"digest": F.sha1(F.encode("payload", "UTF-8")), "bytes": F.octet_length("payload")})
    revisits = saved(find_revisits(saved(body.select("id", "digest", "bytes")), min_bytes).dropDuplicates(["id"]))
    revisit = F.col("refers_to").isNotNull()
    name = lambda key: F.concat(F.lit("<urn:record:"), F.coalesce(key.cast("string"), F.lit("")), F.lit(">"))
    length = F.lit(len(HTTP)) + F.when(revisit, 0).otherwise(F.col("bytes"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"), _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", name(F.col("id"))),
        _field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _field("WARC-Target-URI", F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(_field("WARC-Refers-To", name(F.col("refers_to"))),
                                 _field("WARC-Profile", F.lit(PROFILE)))).otherwise(""),
        _field("Content-Type", F.lit("application/http; msgtype=response")),
        F.lit("Content-Length: "), length.cast("string"), F.lit(END), F.lit(HTTP))
    lines = body.join(sized(revisits), "id", "left").select(F.concat(head, F.when(revisit, "").otherwise(F.col("payload"))).alias("value"))
    lines.write.option("lineSep", END).option("compression", "gzip").option(
        "maxRecordsPerFile", records_per_file).text(path)


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[str, str, str, str | None, bytes]]:
    """Record id, type, url, refers-to and payload of the records of one archive, in file order."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            fields[key.lower()] = value.strip()
        block = stream.read(int(fields.get("content-length", 0)))
        if "msgtype=response" in fields.get("content-type", ""):
            block = block.partition(b"\r\n\r\n")[2]
        yield (fields.get("warc-record-id", ""), fields.get("warc-type", ""), fields.get("warc-target-uri", ""),
               fields.get("warc-refers-to"), block)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC files in ``path``, gzipped or not.

    A task holds one file as stored and unpacks it record by record, so files should stay
    well below the memory of a task; ``write_archive`` begins a new one after a number of records.
    """
    prepare(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["record_id", "type", "url", "refers_to", "payload"]
        for content in (value.as_py() for batch in batches for value in batch.column(0)):
            packed = io.BytesIO(content)
            stream = io.BufferedReader(gzip.GzipFile(fileobj=packed)) if content[:2] == b"\x1f\x8b" else packed
            rows, size = [], 0
            for row in parse_records(stream):
                rows.append(row)
                size += len(row[-1])
                if size > OUT_BYTES:
                    yield batch_of(rows, names)
                    rows, size = [], 0
            yield batch_of(rows, names)

    def batch_of(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 5
        kinds = [pa.string()] * 4 + [pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    return files.mapInArrow(run, READ_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Per record of ``read_archive``: id, type, refers_to, and bytes and digest of the full payload.

    A revisit record takes them from the response that it refers to; they are null if the
    archive lacks it.
    """
    number = lambda column: F.regexp_extract(column, r"<urn:record:(-?\d+)>", 1).try_cast("long")
    rows = saved(records.select(number("record_id").alias("id"), "type", number("refers_to").alias("refers_to"),
                                F.length("payload").cast("long").alias("bytes"), F.sha1("payload").alias("digest")))
    responses = rows.where("type = 'response'")
    originals = responses.select(F.col("id").alias("refers_to"), "bytes", "digest").dropDuplicates(["refers_to"])
    revisits = rows.where("type = 'revisit'").select("id", "type", "refers_to")
    return responses.unionByName(revisits.join(originals, "refers_to", "left"))
