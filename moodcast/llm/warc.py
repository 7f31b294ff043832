"""Writing web pages as WARC 1.1 archives, and reading archives back in splits.

Writing uses Spark's text writer: a record is one "line" whose terminator is the blank line pair
that ends WARC records.  Pages whose payload another page already holds become ``revisit``
records, which name that page and carry HTTP headers only.

Reading cuts the files at every occurrence of the version line.  Such an occurrence is only a
*candidate* record, because payloads can hold archive text themselves.  Each candidate's declared
length names its successor's offset.  A record is real if the chain of successors from the start
of its file reaches it.  Unbroken runs of the chain are contracted first; pointer jumping then
follows the runs in a logarithmic number of steps.  Only runs and offsets are shuffled; payloads
stay where they were read, except those that hold candidates inside.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodcast.llm.common import written

VERSION = "WARC/1.1\r\n"
END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The digits of base 32 as Spark's conv() writes them, and as RFC 4648 does.
CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
RFC_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base 32 SHA-1 of a binary column, as WARC headers write digests."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), CONV_DIGITS, RFC_DIGITS)


def write_archives(pages: DataFrame, folder: str, page_id: str, url: str, payload: str,
                   min_revisit_bytes: int = 0) -> None:
    """Write one record per page below ``folder``; a null payload is an empty one.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the largest
    id is the ``response``; the others are revisits of it.  Repeated rows of that largest id are all
    responses, and so are pages that share a payload but have no id among them.  A null id is written
    as an empty one, a null address leaves its header out, and line breaks in addresses become blanks.
    """
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).alias("id"), F.translate(F.col(url), "\r\n", "  ").alias("url"),
                        body.alias("body"), base32_sha1(body).alias("digest"))
    # Written before the join: the planner then knows its size, and payloads are not shuffled
    # as long as the repeated ones are few.
    repeated = written(rows.where(F.octet_length("body") >= min_revisit_bytes).groupBy("digest")
                       .agg(F.count("*").alias("n"), F.max("id").alias("first")).where("n > 1").drop("n"),
                       "repeated-payloads")
    rows = rows.join(repeated, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("body"), F.lit(END))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("body").cast("string")))
    urn = lambda id_: F.concat(F.lit("<urn:page:"), F.coalesce(id_.cast("string"), F.lit("")), F.lit(">\r\n"))
    rows = rows.select(F.concat(
        F.lit(f"{VERSION}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), urn(F.col("id")),
        F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), "url"), F.lit("")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nWARC-Payload-Digest: sha1:"), "digest", F.lit("\r\n"),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {PROFILE}\r\nWARC-Refers-To: "), urn(F.col("first")))).otherwise(""),
        F.lit("Content-Length: "), F.octet_length(block), F.lit(END), block).alias("value"))
    rows.write.option("lineSep", END).text(folder)


def _with_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each piece's offset from the start of the first piece of its split."""
    split, end = None, 0
    for batch in batches:
        sizes = pc.add(pc.cast(pc.binary_length(batch["piece"]), pa.int64()), len(VERSION)).to_numpy(zero_copy_only=False)
        at = []
        for key, size in zip(zip(batch["file"].to_pylist(), batch["split"].to_pylist(), strict=True), sizes, strict=True):
            if key != split:
                split, end = key, 0
            at.append(end)
            end += int(size)
        yield pa.record_batch([batch["file"], batch["split"], pa.array(at, pa.int64()), batch["piece"]],
                              ["file", "split", "local", "piece"])


def _header(name: str) -> Column:
    head = F.substring_index(F.col("text"), END, 1)
    return F.nullif(F.regexp_extract(F.concat(F.lit("\r\n"), head), rf"(?i)\r\n{name}:\s*([^\r\n]*)", 1), F.lit(""))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of all uncompressed archives in a folder.

    Returns ``file``, ``at`` (the record's offset), ``type``, ``record_id``, ``refers_to``, ``url``,
    ``digest`` and ``payload`` (binary, without HTTP headers) with its declared ``payload_bytes``.
    ``intact`` tells whether the declared length leads to another record or the end of the file, and,
    unless it is a revisit, whether the payload has the declared digest.  A record of a wrong length
    ends at the next version line, where reading goes on; a folder without records gives no rows.
    """
    pieces = (spark.read.option("lineSep", VERSION).text(folder)
              .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
                      F.col("value").cast("binary").alias("piece"))
              .mapInArrow(_with_offsets, "file string, split long, local long, piece binary"))
    text = F.col("piece").cast("string")
    length = F.octet_length(F.substring_index(text, END, 1)) + len(END)
    declared = F.regexp_extract(F.substring_index(text, END, 1), r"(?i)\r\nContent-Length:\s*([0-9]{1,18})", 1)
    light = written(pieces.select("file", "split", "local", F.octet_length("piece").alias("bytes"),
                                  (length + F.nullif(declared, F.lit("")).cast("long") + len(END)).alias("span")), "candidates")
    # A file begins with the version line, so its first piece is empty and ends where a record starts.
    of_file = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = written(light.groupBy("file", "split").agg(F.sum(F.col("bytes") + len(VERSION)).alias("size"))
                     .select("file", "split", F.coalesce(F.sum("size").over(of_file), F.lit(0)).alias("base")), "splits")
    at = (F.col("base") + F.col("local") - len(VERSION)).alias("at")
    candidates = light.join(splits, ["file", "split"]).select(
        "file", at, "bytes", (at + len(VERSION) + F.col("span")).alias("next")).where("at >= 0")
    records = _reachable(candidates)
    owner = F.last(F.when(F.col("real"), F.col("at")), ignorenulls=True).over(Window.partitionBy("file").orderBy("at"))
    # Pieces that aren't a whole record: those inside payloads, and the records that hold them.
    records = records.withColumn("owner", owner).withColumn(
        "whole", F.col("real") & (F.col("next") == F.col("at") + len(VERSION) + F.col("bytes")))
    # A piece belongs to the record before it, which ends before the next record: no more than that is gathered.
    odd = written(records.where("not whole or broken").select("file", "at", "owner", "next", "broken"), "split-records")

    placed = pieces.join(splits, ["file", "split"]).select("file", at, "piece").where("at >= 0")
    placed = placed.join(odd, ["file", "at"], "left")
    joined = (placed.where("next is not null or owner is not null").where("owner is not null").groupBy("file", "owner")
              .agg(F.sort_array(F.collect_list(F.struct("at", "piece"))).alias("parts"),
                   F.max(F.when(F.col("at") == F.col("owner"), F.col("next"))).alias("next"), F.max("broken").alias("broken"))
              .select("file", F.col("owner").alias("at"), F.expr(
                  f"substring(array_join(transform(parts, p -> cast(p.piece as string)), '{VERSION}'), 1)").cast("binary").alias("piece"),
                  "next", "broken"))
    joined = joined.select("file", "at", "broken", F.expr(f"substring(piece, 1, int(next - at - {len(VERSION)}))").alias("piece"))
    whole = placed.where("next is null and owner is null").select("file", "at", F.lit(False).alias("broken"), "piece")
    return _parsed(whole.unionByName(joined))


def _parsed(records: DataFrame) -> DataFrame:
    records = records.withColumn("text", F.col("piece").cast("string"))
    head = F.octet_length(F.substring_index("text", END, 1)) + len(END)
    block = F.expr("substring(piece, head + 1, octet_length(piece) - head - 4)")
    http = F.octet_length(F.substring_index(F.col("block").cast("string"), END, 1)) + len(END)
    digest = F.regexp_replace(_header("WARC-Payload-Digest"), "^sha1:", "")
    payload = F.expr("substring(block, http + 1)")
    same = digest.isNull() | (F.lower(_header("WARC-Type")) == "revisit") | (digest == base32_sha1(payload))
    return (records.withColumn("head", head).withColumn("block", block).withColumn("http", http)
            .select("file", "at", _header("WARC-Type").alias("type"), _header("WARC-Record-ID").alias("record_id"),
                    _header("WARC-Refers-To").alias("refers_to"), _header("WARC-Target-URI").alias("url"),
                    digest.alias("digest"),
                    F.regexp_extract(F.substring_index(F.col("block").cast("string"), END, 1),
                                     r"(?i)\r\nContent-Length:\s*([0-9]+)", 1).cast("long").alias("payload_bytes"),
                    payload.alias("payload"), (~F.col("broken") & F.coalesce(same, F.lit(True))).alias("intact")))


def _reachable(candidates: DataFrame) -> DataFrame:
    """Mark as ``real`` the candidates that the chain from offset 0 of their file reaches.

    A candidate that leads nowhere is ``broken``: its ``next`` becomes the following candidate, or its own end.
    """
    order = Window.partitionBy("file").orderBy("at")
    breaks = (~F.lag("next").over(order).eqNullSafe(F.col("at"))).cast("int")
    runs = written(candidates.withColumn("_break", breaks).withColumn("run", F.sum("_break").over(order)).drop("_break"), "runs")
    ends = runs.groupBy("file", "run").agg(F.max_by(F.struct("next", "at", "bytes"), "at").alias("last")).select(
        "file", "run", "last.next", F.col("last.at").alias("last"), (F.col("last.at") + len(VERSION) + F.col("last.bytes")).alias("end"))
    # Where the last record of each run leads: a place within another run, the end of the file, or nowhere.
    places = runs.select("file", F.col("at").alias("next"), F.col("run").alias("to"))
    leading = ends.join(places, ["file", "next"], "left")
    final = F.col("run") == F.max("run").over(Window.partitionBy("file"))
    lost = F.col("to").isNull() & ~F.col("next").eqNullSafe(F.max("end").over(Window.partitionBy("file")))
    jumps = written(leading.select(
        "file", "run", "last", lost.alias("broken"), F.when(lost & ~final, F.col("run") + 1).otherwise(F.col("to")).alias("to"),
        F.when(lost, F.col("end")).otherwise(F.col("next")).alias("entry")), "jumps")
    entries = runs.where("at = 0").select("file", "run", F.col("at").alias("entry"))
    reached, leads, known = entries.select("file", "run"), jumps.where("to is not null").select("file", "run", "to"), -1
    while (count := reached.count()) > known and not leads.isEmpty():
        known = count
        further = reached.join(leads, ["file", "run"]).select("file", F.col("to").alias("run"))
        reached = written(reached.union(further).distinct(), "reached")
        leads = written(leads.join(leads.select("file", F.col("run").alias("to"), F.col("to").alias("then")), ["file", "to"])
                        .select("file", "run", F.col("then").alias("to")), "leads")
    entered = entries.union(reached.join(jumps.where("to is not null"), ["file", "run"]).select("file", F.col("to").alias("run"), "entry"))
    entered = entered.groupBy("file", "run").agg(F.min("entry").alias("entry"))
    broken = jumps.where("broken").select("file", F.col("last").alias("at"), F.col("entry").alias("end"), "broken")
    return runs.join(entered, ["file", "run"], "left").join(broken, ["file", "at"], "left").select(
        "file", "at", "bytes", F.coalesce("end", "next").alias("next"), F.coalesce("broken", F.lit(False)).alias("broken"),
        F.coalesce(F.col("at") >= F.col("entry"), F.lit(False)).alias("real"))
