"""Parse WARC record (ISO 28500) headers into columns. Records are read by :mod:`trendlens.llm.archives`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HEADER_TERMINATOR = "\r\n\r\n"


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each binary ``record`` into columns. Null, missing or malformed values yield null.

    Output columns are ``record_id``, ``warc_type``, ``profile``, ``target_uri``, ``warc_date``, ``payload_digest``,
    ``is_truncated`` (flagged, or shorter than declared), ``http_status``, ``http_headers`` and ``payload``.
    """
    record = F.col("record").cast("binary")

    def extract_header(content: Column) -> Column:
        return F.substring_index(content.cast("string"), _HEADER_TERMINATOR, 1)

    def get_field(name: str) -> Column:
        value = F.regexp_extract("warc_head", rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
        return F.nullif(F.rtrim(value), F.lit(""))

    content_length = get_field("Content-Length").try_cast("int")
    block = F.substring(
        record,
        F.octet_length("warc_head") + len(_HEADER_TERMINATOR) + 1,
        F.col("declared"),
    )
    payload = F.substring(
        "block",
        F.octet_length("http_head") + len(_HEADER_TERMINATOR) + 1,
        F.col("declared"),
    )
    return (
        records.select(
            record.alias("record"), extract_header(record).alias("warc_head")
        )
        .withColumn("declared", content_length)
        .withColumn("block", block)
        .withColumn("http_head", extract_header(F.col("block")))
        # The generator blocks predicate pushdown. Otherwise each pushed predicate would re-parse the record.
        .select(
            F.inline(F.array(F.struct("warc_head", "declared", "block", "http_head")))
        )
        .select(
            get_field("WARC-Record-ID").alias("record_id"),
            F.lower(get_field("WARC-Type")).alias("warc_type"),
            get_field("WARC-Profile").alias("profile"),
            get_field("WARC-Target-URI").alias("target_uri"),
            get_field("WARC-Date").try_cast("timestamp").alias("warc_date"),
            get_field("WARC-Payload-Digest").alias("payload_digest"),
            (
                get_field("WARC-Truncated").isNotNull()
                | (F.length("block") < F.col("declared"))
            ).alias("is_truncated"),
            F.regexp_extract("http_head", r"^HTTP/\S+ +(\d{3})", 1)
            .try_cast("int")
            .alias("http_status"),
            F.when(
                F.col("http_head").startswith("HTTP/"),
                _parse_header_fields(F.col("http_head")),
            ).alias("http_headers"),
            payload.alias("payload"),
        )
    )


def header_values(headers: Column, name: str) -> Column:
    """Return all values for a lower-case header name from an array of ``name``/``value`` structs."""
    return F.filter(headers, lambda header: F.lower(header["name"]) == name)["value"]


def _parse_header_fields(raw_header: Column) -> Column:
    """Parse header fields in order, keeping duplicates and unfolding continuation lines."""
    unfolded = F.regexp_replace(raw_header, r"\r\n[ \t]+", " ")
    names, values = (
        F.regexp_extract_all(unfolded, F.lit(r"\n([^:\s]+):[ \t]*([^\r\n]*)"), group)
        for group in (1, 2)
    )
    return F.zip_with(
        names,
        values,
        lambda name, value: F.struct(name.alias("name"), F.rtrim(value).alias("value")),
    )
