"""Content-addressed archive of web captures with exact WARC headers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostwatch.session import run_folder
from hostwatch.sources.tables import read_table

_LINE = "\r\n"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 digest in upper-case base32, as WARC headers carry it."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", body_col: str = "html",
                  min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Archive one record per row: ``payloads`` holds each body once, ``records`` the exact headers.

    Of records with equal payloads of ``min_bytes`` or more, that with the
    smallest id is a response and the others revisit it; smaller payloads
    are always responses. Of rows that repeat an id and a payload, the first
    by url is taken, and of wholly equal rows one. Null bodies are empty
    payloads; a null id sorts last and is written as ``unknown``. ``date``
    is the capture time in the headers.
    """
    payload = F.encode(F.coalesce(F.col(body_col), F.lit("")), "UTF-8")
    captures = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    captures = captures.select("id", "url", "payload", F.sha2("payload", 256).alias("address"))
    rank = F.struct(F.col("id").isNull().alias("missing"), "id", "url")
    stored = captures.groupBy("address").agg(F.first("payload").alias("payload"), F.min(rank).alias("first"))
    stored.write.parquet(f"{folder}/payloads")

    spark = pages.sparkSession
    stored = spark.read.parquet(f"{folder}/payloads").select(
        "address", "first", F.octet_length("payload").alias("size"), base32_sha1(F.col("payload")).alias("digest"))
    repeated = captures.groupBy("address", "id", "url").count()
    rows = repeated.join(stored, "address").select("*", F.explode(F.sequence(F.lit(1), F.col("count").cast("int"))).alias("copy"))
    name = F.coalesce(F.col("id").cast("string"), F.lit("unknown"))
    revisit = (F.col("size") >= min_bytes) & ~(rank.eqNullSafe(F.col("first")) & (F.col("copy") == 1))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE}Content-Length: "),
                    F.col("size").cast("string"), F.lit(_LINE * 2))
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))
    header = F.concat_ws(
        _LINE, F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), name, F.lit(":"), F.col("copy").cast("string"), F.lit(">")),
        F.lit(f"WARC-Date: {date}"), F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.coalesce(F.col("first.id").cast("string"), F.lit("unknown")), F.lit(":1>"))),
        F.lit("Content-Type: application/http; msgtype=response"), F.concat(F.lit("Content-Length: "), length.cast("string")),
        F.lit(_LINE))
    (rows.select("id", "address", F.encode(header, "UTF-8").alias("header"), F.encode(http, "UTF-8").alias("http_header"))
     .write.parquet(f"{folder}/records"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive, joined with its payload.

    ``record`` is the whole WARC record, ``payload`` the full body also for
    revisits; type, digest and reference come from the header. A payload
    that doesn't have the digest it is stored under raises an error.
    """
    intact = F.when(F.sha2("payload", 256) == F.col("address"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("address"))).cast("binary"))
    payloads = spark.read.parquet(f"{folder}/payloads").select("address", intact.alias("payload"))
    payloads = payloads.select("*", F.octet_length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest"))
    text = F.decode("header", "UTF-8")
    records = spark.read.parquet(f"{folder}/records").select(
        "*", F.regexp_extract(text, r"\r\nWARC-Type: (\w+)", 1).alias("record_type"),
        F.nullif(F.regexp_extract(text, r"\r\nWARC-Refers-To: <urn:page:(.*):1>", 1), F.lit("")).alias("refers_to"))
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return records.join(payloads, "address").withColumn("record", F.concat("header", "http_header", body))


def export_warc(archive: DataFrame, folder: str) -> None:
    """Write the records of ``read_archive`` as gzipped WARC files for other tools."""
    (archive.select(F.col("record").cast("string")).write.option("lineSep", _LINE * 2).option("compression", "gzip").text(folder))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive ``pages`` and read it back: each page's payload size, digest, record type and reference."""
    folder = run_folder(spark, "page-archive")
    write_archive(read_table(spark, tables_dir, "pages"), folder)
    return read_archive(spark, folder).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").try_cast("long").alias("refers_to"))
