"""Web pages in WARC archives: writing with repeated payloads stored once, and reading in parallel.

``write_archives`` stores each payload with its first page. Other pages with the same
payload become revisit records, which hold no payload but refer to the first.

``read_archives`` cuts large files into blocks, so a task may start in the middle of a
payload, and payloads may hold text that looks like a record. Tasks therefore only
report candidates: places where a record seems to begin, each with its successor, the
place where the next one must begin by its stated length. Within a block, a chain of
successors is followed to where it leaves the block. Between blocks, pointer jumping
from the start of each file doubles the known part of the chain every round. Only
records on that chain are real. A second pass cuts the blocks at them.

Archives lie wherever Spark reads and writes. Files must not be compressed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenurelens.session import intermediates, materialize, new_output_dir, release, table_path

#: Copies of a repeated payload's row, so that pages of one payload join in as many tasks.
SALTS = 16
#: Bits of the table that tells which payloads can't be repeated ones.
FILTER_BITS = 1 << 22
LINE = "\r\n"
MAGIC = b"WARC/1."
#: Every record but a file's first follows a line end, which no header value can hold.
BREAK = b"\r\n" + MAGIC
PAGE_URN = "urn:x-page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = pa.schema(
    [
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("headers", pa.string()),
        ("http_headers", pa.string()),
        ("payload", pa.binary()),
    ]
)
RECORD_DDL = "file string, offset bigint, headers string, http_headers string, payload binary"
_CHAIN_DDL = "file string, block bigint, start bigint, last bigint, leaves bigint"
_CHAIN_SCHEMA = pa.schema(
    [("file", pa.string()), *((name, pa.int64()) for name in ("block", "start", "last", "leaves"))]
)
_PART_SCHEMA = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("at", pa.int64()), ("data", pa.binary())])

_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE)


def sha1_base32(data: Column) -> Column:
    """The SHA-1 of a string or binary column in upper-case base 32, as archives write it."""
    hexadecimal = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(hexadecimal, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _lines(*parts: tuple[str, Column | str]) -> Column:
    """Header lines; one whose value is null is left out."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit(LINE))
    return F.concat(*[F.coalesce(line(name, value), F.lit("")) for name, value in parts], F.lit(LINE))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write one record for each ``page_id, url, html`` row to uncompressed archives in ``folder``.

    Of the pages with equal payloads of at least ``least_bytes`` the one with the
    smallest ``page_id`` is a response, the others are revisits. Rows that repeat that
    page's id are responses too, and so are copies of which none has an id. A null html is
    an empty payload. A page without a url is archived under a name made from its id.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), payload.alias("payload"))
    rows = rows.withColumns(
        {"digest": sha1_base32(F.col("payload")), "mark": F.xxhash64("payload"), "bytes": F.octet_length("payload")}
    )
    before = intermediates()
    repeated = (
        rows.where(F.col("bytes") >= least_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"), F.min("mark").alias("mark"))
        .where("n > 1 and first_id is not null")
        .select("digest", "first_id", "mark")
    )
    repeated = materialize(repeated, "repeated-payloads")
    perhaps = _perhaps_among(repeated)
    copies = repeated.select("digest", "first_id", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    salt = F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)).cast("int")
    joined = rows.where(perhaps).withColumn("salt", salt).join(copies, ["digest", "salt"], "left").drop("salt")
    rows = rows.where(~perhaps).withColumn("first_id", F.lit(None).cast("bigint")).unionByName(joined)
    revisit = F.col("first_id").isNotNull() & ~F.col("first_id").eqNullSafe(F.col("page_id"))
    name = lambda c: F.concat(F.lit(PAGE_URN), F.coalesce(F.col(c).cast("string"), F.lit("")))
    in_brackets = lambda c: F.concat(F.lit("<"), name(c), F.lit(">"))
    if_revisit = lambda value: F.when(revisit, value)
    written = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{LINE}"),
        _lines(("Content-Type", "text/html; charset=utf-8"), ("Content-Length", F.col("bytes").cast("string"))),
    )
    content = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    # A url can't break the header: white space and control characters are percent-encoded.
    clean = F.when(F.col("url").rlike(r"[\x00-\x20\x7F]"), _encode_controls(F.col("url"))).otherwise(F.col("url"))
    record = F.concat(
        F.lit(f"WARC/1.1{LINE}"),
        _lines(
            ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
            ("WARC-Record-ID", in_brackets("page_id")),
            ("WARC-Date", F.date_format(written, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
            ("WARC-Target-URI", F.coalesce(clean, name("page_id"))),
            ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
            ("WARC-Refers-To", if_revisit(in_brackets("first_id"))),
            ("WARC-Profile", if_revisit(F.lit(PROFILE))),
            ("Content-Type", "application/http;msgtype=response"),
            ("Content-Length", F.octet_length(content).cast("string")),
        ),
        content,
    )
    rows.select(record.alias("value")).write.option("lineSep", LINE * 2).text(folder)
    release(pages.sparkSession, intermediates() - before)


def _perhaps_among(repeated: DataFrame) -> Column:
    """False only for a payload whose ``mark`` isn't in ``repeated``.

    A bit table of fixed size tells which payloads need no join, so that they aren't
    shuffled. Where it fills up, more payloads are joined; the result is the same.
    """
    slot = F.pmod("mark", F.lit(FILTER_BITS))
    filled = repeated.select(slot.alias("slot")).distinct().toPandas()["slot"].to_numpy(dtype=np.int64)
    bits = np.zeros(FILTER_BITS, dtype=np.uint8)
    bits[filled] = 1
    table = F.lit(bytearray(np.packbits(bits, bitorder="little").tobytes()))
    byte = F.conv(F.hex(F.substring(table, (slot / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (slot % 8).cast("int")) == 1


def _encode_controls(url: Column) -> Column:
    """The url with white space and control characters percent-encoded."""
    code = lambda c: F.concat(F.lit("%"), F.lpad(F.hex(F.ascii(c)), 2, "0"))
    parts = F.split(url, "")
    return F.array_join(F.transform(parts, lambda c: F.when(c.rlike(r"[\x00-\x20\x7F]"), code(c)).otherwise(c)), "")


@dataclass
class Row:
    """The bytes between two record beginnings, real or not, and where they lie in their block."""

    file: str
    block: int
    start: int
    data: bytes
    end: int
    new_block: bool

    def successor(self) -> int | None:
        """Where the next record must begin, if one begins here."""
        head = self.data.find(b"\r\n\r\n")
        length = _LENGTH.search(self.data, 0, head + 2) if head > 0 and self.data.startswith(MAGIC) else None
        return self.start + head + 4 + int(length[1]) + 4 if length else None


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Row]:
    """The lines of a scan, with places counted from the start of the block's first line."""
    here, place = None, 0
    for batch in batches:
        for file, block, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            new = here != (file, block)
            if new:
                here, place = (file, block), 0
            data = value.as_py()
            end = place + len(data) + len(BREAK)
            if new and not block:
                yield Row(file, block, 0, data, end, new)
            else:
                yield Row(file, block, place - len(MAGIC), MAGIC + data, end, new)
            place = end


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each candidate the last record of its chain in this block, and where that one's successor is.

    One more row for each block, without a start, gives its length and its first place.
    """
    found: dict[int, int] = {}
    first: Row | None = None
    last: Row | None = None

    def rows() -> pa.RecordBatch:
        ends: dict[int, tuple[int, int]] = {}
        for start in reversed(found):
            ends[start] = ends.get(found[start], (start, found[start]))
        n = len(ends) + 1
        columns = [
            [first.file] * n,
            [first.block] * n,
            [*ends, None],
            [*(e[0] for e in ends.values()), first.start],
            [*(e[1] for e in ends.values()), last.end],
        ]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _CHAIN_SCHEMA)], schema=_CHAIN_SCHEMA)

    for row in _rows(batches):
        if row.new_block:
            if first:
                yield rows()
            found, first = {}, row
        successor = row.successor()
        if successor is not None:
            found[row.start] = successor
        last = row
    if first:
        yield rows()


@dataclass
class Block:
    """What a task must know of a block: all but the lines themselves."""

    base: int
    first: int
    final: bool
    #: Where the first real record begins in the block.
    entry: int | None = None
    #: A record of an earlier block that may reach into this one, and its end.
    open_record: int = -1
    open_until: int = -1


@dataclass
class _Open:
    start: int
    end: int
    data: list[bytes] = field(default_factory=list)
    size: int = 0

    def add(self, part: bytes) -> None:
        self.data.append(part)
        self.size += len(part)

    def whole(self) -> bytes:
        # The end counts two line ends that aren't part of the record.
        return b"".join(self.data)[: self.end - self.start - 4]


def _record(file: str, offset: int, data: bytes) -> dict:
    """A record's parts. Only HTTP messages have ``http_headers``; the payload of others is all they hold."""
    head = data.find(b"\r\n\r\n") + 4
    http = data.find(b"\r\n\r\n", head) + 4 if data.startswith(b"HTTP/", head) else head
    http = len(data) if http < head else http
    text = lambda part: part.decode("utf-8", "replace")
    return {
        "file": file,
        "offset": offset,
        "headers": text(data[: head - 2]),
        "http_headers": text(data[head:http]) if http > head else None,
        "payload": data[http:],
    }


def _cut(batches: Iterator[pa.RecordBatch], blocks: dict[tuple[str, int], Block], parts: bool) -> Iterator[pa.RecordBatch]:
    """Records that lie in one task's block; or, with ``parts``, the parts of all others."""
    current: _Open | None = None
    here: Block | None = None
    file, expected = "", None
    waiting: list[dict] = []
    held = 0
    schema = _PART_SCHEMA if parts else RECORD_SCHEMA

    def close() -> None:
        nonlocal held
        whole = current.size >= current.end - current.start - 4 or here.final
        if whole != parts:
            offset = here.base + current.start
            data = current.whole()
            waiting.append({"file": file, "offset": offset, "at": offset, "data": data} if parts else _record(file, offset, data))
            held += len(data)

    for row in _rows(batches):
        if row.new_block:
            if current:
                close()
            current, here, file = None, blocks[row.file, row.block], row.file
            expected = here.entry
        if row.start == expected:
            if current:
                close()
            expected = row.successor()
            current = _Open(row.start, expected)
            current.add(row.data)
        elif current:
            if current.size < current.end - current.start - 4:
                current.add(b"\r\n" + row.data)
        elif parts and here.base + row.start < here.open_until:
            at = here.base + row.start
            waiting.append({"file": file, "offset": here.open_record, "at": at, "data": b"\r\n" + row.data})
            held += len(row.data)
        if held > 1 << 22:
            yield pa.RecordBatch.from_pylist(waiting, schema=schema)
            waiting, held = [], 0
    if current:
        close()
    if waiting:
        yield pa.RecordBatch.from_pylist(waiting, schema=schema)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            data = b"".join(part["data"] for part in row["parts"])
            length = _LENGTH.search(data, 0, data.find(b"\r\n\r\n") + 2)
            end = data.find(b"\r\n\r\n") + 4 + int(length[1])
            yield pa.RecordBatch.from_pylist([_record(row["file"], row["offset"], data[:end])], schema=RECORD_SCHEMA)


def _scan(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The archives cut at everything that looks like a record's beginning."""
    lines = spark.read.option("lineSep", BREAK.decode()).text(paths)
    return lines.select("_metadata.file_path", "_metadata.file_block_start", F.col("value").cast("binary").alias("value"))


def _reachable(chains: DataFrame) -> DataFrame:
    """The rows ``file, start, last, leaves`` whose start can be reached from place 0 of the file.

    Only candidates at which some chain arrives matter between blocks, so there are
    about as many rows as blocks. Every round doubles the length of all jumps.
    """
    arrivals = chains.select("file", F.col("leaves").alias("start")).distinct()
    nodes = chains.where("start = 0").unionByName(
        chains.where("start > 0").join(arrivals, ["file", "start"], "left_semi")
    )
    nodes = materialize(nodes, "chain-nodes")
    known = nodes.where("start = 0").select("file", "start")
    jumps = nodes.select("file", "start", F.col("leaves").alias("to"))
    jumps = jumps.join(nodes.select("file", F.col("start").alias("to")), ["file", "to"], "left_semi")
    while True:
        jumps = materialize(jumps.select("file", "start", "to"), "chain-jumps")
        if not jumps.head(1):
            return nodes.join(known, ["file", "start"], "left_semi")
        reached = known.join(jumps, ["file", "start"]).select("file", F.col("to").alias("start"))
        known = materialize(known.unionByName(reached), "chain-known")
        further = jumps.select("file", F.col("start").alias("to"), F.col("to").alias("beyond"))
        jumps = jumps.join(further, ["file", "to"]).select("file", "start", F.col("beyond").alias("to"))


def find_blocks(spark: SparkSession, folder: str) -> dict[tuple[str, int], Block]:
    """The blocks of all archives with their first real records.

    This is the only thing about the archives that the driver holds: one small entry
    for each block of ``spark.sql.files.maxPartitionBytes``.
    """
    before = intermediates()
    stored = materialize(_scan(spark, folder).mapInArrow(_chains, _CHAIN_DDL), "record-chains")
    of_file = Window.partitionBy("file").orderBy("block")
    bases = stored.where("start is null").select(
        "file",
        "block",
        F.col("last").alias("first"),
        F.coalesce(F.sum("leaves").over(of_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("base"),
        F.lead("block").over(of_file).isNull().alias("final"),
    )
    places = [(F.col("base") + F.col(c)).alias(c) for c in ("start", "last", "leaves")]
    chains = stored.where("start is not null").join(F.broadcast(bases), ["file", "block"]).select("file", "block", *places)
    blocks = {
        (r["file"], r["block"]): Block(r["base"], r["first"], r["final"]) for r in bases.orderBy("file", "block").collect()
    }
    entries = {(r["file"], r["block"]): r for r in _reachable(chains).collect()}
    open_record, of = (-1, -1), None
    for (file, number), block in blocks.items():
        block.open_record, block.open_until = open_record if file == of else (-1, -1)
        of, open_record = file, (block.open_record, block.open_until)
        if entry := entries.get((file, number)):
            block.entry, open_record = entry["start"] - block.base, (entry["last"], entry["leaves"])
    release(spark, intermediates() - before)
    return blocks


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records: ``file, offset, headers, http_headers, payload``.

    A damaged record ends what can be read of its file, as nothing proves where the next
    one begins. The last record of a file may be cut short. A file that doesn't begin
    with a record has none.
    """
    blocks = find_blocks(spark, folder)
    records = _scan(spark, folder).mapInArrow(lambda batches: _cut(batches, blocks, False), RECORD_DDL)
    # Rarely, a payload that looks like a record lies across two blocks. Its files are read once more.
    across = {file for (file, _), b in blocks.items() if b.base + b.first < b.open_until}
    if not across:
        return records
    parts = _scan(spark, sorted(across)).mapInArrow(
        lambda batches: _cut(batches, blocks, True), "file string, offset bigint, at bigint, data binary"
    )
    gathered = parts.groupBy("file", "offset").agg(F.array_sort(F.collect_list(F.struct("at", "data"))).alias("parts"))
    return records.unionByName(gathered.mapInArrow(_joined, RECORD_DDL))


def header(name: str, headers: str = "headers") -> Column:
    """The value of a header line, null without it."""
    return F.nullif(F.regexp_extract(headers, rf"(?im)^{name}:[ \t]*(.*?)[ \t]*\r?$", 1), F.lit(""))


def page_records(records: DataFrame) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of archived pages.

    Size and digest are those of the stored payload, for revisits those stated in the record.
    """
    page = lambda name: F.regexp_extract(header(name), rf"^<{PAGE_URN}(-?\d+)>$", 1)
    number = lambda name: F.when(page(name) != "", page(name)).cast("bigint")
    revisit = header("WARC-Type") == "revisit"
    return records.select(
        number("WARC-Record-ID").alias("page_id"),
        F.when(revisit, header("Content-Length", "http_headers").cast("bigint"))
        .otherwise(F.octet_length("payload"))
        .cast("bigint")
        .alias("payload_bytes"),
        F.when(revisit, F.replace(header("WARC-Payload-Digest"), F.lit("sha1:"), F.lit("")))
        .otherwise(sha1_base32(F.col("payload")))
        .alias("payload_digest"),
        header("WARC-Type").alias("record_type"),
        number("WARC-Refers-To").alias("refers_to"),
    )


def page_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and describe each page's record."""
    folder = new_output_dir(spark, "web-archives")
    write_archives(spark.read.parquet(table_path(tables_dir, "pages")), folder)
    return page_records(read_archives(spark, folder))
