"""Derive metadata and plain-text conversion records from WARC responses."""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: What holds no text of the page, and the tags that end a line.
_HIDDEN = re.compile(r"<(!--|!doctype|(?:script|style|noscript|template)\b)", re.I)
_BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|nav|article|section|header|footer|title|"
                    r"blockquote|pre)\b[^>]*>", re.I)
_TAG = re.compile(r"<[a-zA-Z/!?][^>]*>")


def visible(page: str) -> str:
    """The page with a space for each comment, script and the like; unclosed ones stay."""
    kept, at, unclosed = [], 0, set()
    for opening in _HIDDEN.finditer(page):
        name = opening[1].lower()
        if opening.start() < at or name in unclosed:
            continue
        end = {"!--": "-->", "!doctype": ">"}.get(name, rf"</{name}\s*>")
        closing = re.compile(end, re.I).search(page, opening.end())
        if closing:
            kept += page[at:opening.start()], " "
            at = closing.end()
        else:
            unclosed.add(name)  # so no search is repeated
    return "".join([*kept, page[at:]])


def plain_text(page: str | None) -> str:
    """Visible text of an HTML page, a line for each block; white space is collapsed."""
    text = visible(page or "")
    # No tag begins after the last bracket that could end one.
    tags = text.rfind(">") + 1
    text = html.unescape(_TAG.sub("", _BREAK.sub("\n", text[:tags])) + text[tags:])
    return "\n".join(line for raw in text.split("\n") if (line := " ".join(raw.split())))


@F.pandas_udf(StringType())
def _plain_texts(pages: pd.Series) -> pd.Series:
    return pages.map(plain_text)


def digest(block: Column) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(block, 256))


def record_id(*parts: Column) -> Column:
    """A stable id, so that a repeated run gives records the same names."""
    h = F.sha2(F.concat_ws("\n", *parts), 256)
    pieces = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), pieces[0], F.lit("-"), pieces[1], F.lit("-8"), pieces[2],
                    F.lit("-a"), pieces[3], F.lit("-"), pieces[4], F.lit(">"))


def derive_records(responses: DataFrame, *carry: str) -> DataFrame:
    """Two linked records for each response record.

    ``responses`` has record_id, target_uri, date and block (an HTTP message as
    text); columns named in ``carry`` are copied.  Returns them with type,
    record_id, refers_to (the response), concurrent_to (the other new record),
    target_uri, date, content_type, block_digest, content_length and block.  The
    metadata block keeps the response's digests and its HTTP header lines.  A
    null block is an empty message; one without a blank line has no payload.
    """
    block = F.coalesce("block", F.lit(""))
    split = F.instr(block, "\r\n\r\n")
    parts = responses.select(
        *carry, "target_uri", "date", F.col("record_id").alias("source"), block.alias("message"),
        F.when(split > 0, F.substring(block, F.lit(1), split - 1)).otherwise(block).alias("head"),
        F.when(split > 0, F.substring(block, split + 4, F.length(block))).otherwise("").alias("payload"))
    key = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("source", "target_uri", "date")]
    lines = F.filter(F.split("head", "\r\n"), lambda line: line != "")
    fields = F.concat(
        F.array(F.concat(F.lit("source-block-digest: "), digest(F.col("message"))),
                F.concat(F.lit("source-payload-digest: "), digest(F.col("payload")))),
        F.transform(lines, lambda line: F.concat(F.lit("source-header: "), line)))
    parts = parts.select(
        *carry, "target_uri", "date", "source",
        record_id(F.lit("metadata"), *key).alias("metadata_id"), record_id(F.lit("conversion"), *key).alias("text_id"),
        F.concat(F.array_join(fields, "\r\n"), F.lit("\r\n")).alias("fields"), _plain_texts("payload").alias("text"))

    def record(kind: str, own: str, other: str, content_type: str, body: str) -> Column:
        return F.struct(F.lit(kind).alias("type"), F.col(own).alias("record_id"), F.col("source").alias("refers_to"),
                        F.col(other).alias("concurrent_to"), F.lit(content_type).alias("content_type"),
                        digest(F.col(body)).alias("block_digest"),
                        F.octet_length(body).cast("long").alias("content_length"), F.col(body).alias("block"))
    both = F.array(record("metadata", "metadata_id", "text_id", "application/warc-fields", "fields"),
                   record("conversion", "text_id", "metadata_id", "text/plain; charset=utf-8", "text"))
    return parts.select(*carry, "target_uri", "date", F.inline(both))


def serialize(records: DataFrame, *carry: str) -> DataFrame:
    """Each derived record as WARC/1.1 text, ready to be concatenated into a file."""
    names = {"WARC-Type": "type", "WARC-Record-ID": "record_id", "WARC-Refers-To": "refers_to",
             "WARC-Concurrent-To": "concurrent_to", "WARC-Target-URI": "target_uri", "WARC-Date": "date",
             "WARC-Block-Digest": "block_digest", "Content-Type": "content_type", "Content-Length": "content_length"}
    head = [F.concat(F.lit(f"{name}: "), F.col(c).cast("string")) for name, c in names.items()]
    return records.select(*carry, F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *head), F.lit("\r\n\r\n"),
                                           F.col("block"), F.lit("\r\n\r\n")).alias("record"))
