"""Comma-separated text files as raw lines, so that damaged ones can be kept and told apart.

Files are read in blocks, by many tasks at once. A quoted field may hold line breaks,
so a line of such a file can be several lines of text; a text line is the beginning of
a new one where an even number of double quotes stands before it. Counting the quotes
of each block first tells every task whether its block begins inside a quoted field.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SCHEMA = pa.schema([("file", pa.string()), ("began", pa.int64()), ("at", pa.int64()), ("line", pa.string())])
_DDL = "file string, began bigint, at bigint, line string"


def _scan(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    lines = spark.read.option("lineSep", "\n").text(paths if isinstance(paths, str) else list(paths))
    return lines.select("_metadata.file_path", "_metadata.file_block_start", "value")


def _open_blocks(scan: DataFrame) -> tuple[dict[tuple[str, int], int], set[str]]:
    """For blocks that begin inside a line, the block in which that line began; and the files with such lines.

    The driver gets one row for each block of ``spark.sql.files.maxPartitionBytes``.
    """
    odd = (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))) % 2
    blocks = scan.groupBy("file_path", "file_block_start").agg(F.sum(odd).alias("odd"))
    found, files = {}, set()
    file, began = None, None
    for row in blocks.orderBy("file_path", "file_block_start").collect():
        if row["file_path"] != file:
            file, began = row["file_path"], None
        if began is not None:
            found[file, row["file_block_start"]] = began
        if row["odd"]:
            began = row["file_block_start"] if (began is None) == (row["odd"] % 2 == 1) else None
        if began is not None:
            files.add(file)
    return found, files


def _lines(batches: Iterator[pa.RecordBatch], opened: dict[tuple[str, int], int]) -> Iterator[pa.RecordBatch]:
    """Whole lines with a null ``began``; parts of lines that reach over a block's end with the block they began in."""
    here: tuple[str, int] | None = None
    began: int | None = None
    held: list[str] = []
    inside, header = 0, False

    def part(began: int, line: str) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"file": here[0], "began": began, "at": here[1], "line": line}], schema=_SCHEMA)

    for batch in batches:
        files, blocks = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        odd = np.asarray(pc.count_substring(batch.column(2), '"')) % 2
        changes = [i for i in range(1, len(files)) if blocks[i] != blocks[i - 1] or files[i] != files[i - 1]]
        for first, last in zip([0, *changes], [*changes, len(files)]):
            if first == last:
                continue
            if (files[first], blocks[first]) != here:
                if held:
                    yield part(here[1] if began is None else began, "\n".join(held))
                here = (files[first], blocks[first])
                began, held, header = opened.get(here), [], here[1] == 0
                inside = int(began is not None)
            texts = batch.column(2).slice(first, last - first).to_pylist()
            after = (inside + np.cumsum(odd[first:last])) % 2
            ends = (np.flatnonzero(after == 0) + 1).tolist()
            inside = int(after[-1])
            if not ends:
                held += texts
                continue
            line = "\n".join([*held, *texts[: ends[0]]])
            lines = [texts[a] if b == a + 1 else "\n".join(texts[a:b]) for a, b in zip(ends, ends[1:])]
            held = texts[ends[-1] :]
            if began is None:
                lines.insert(0, line)
            else:
                yield part(began, line)
                began = None
            if header and lines:
                header = False
                del lines[0]
            nothing = pa.nulls(len(lines), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array([here[0]] * len(lines), pa.string()), nothing, nothing, pa.array(lines, pa.string())], schema=_SCHEMA
            )
    if held:
        yield part(here[1] if began is None else began, "\n".join(held))


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """The lines of all files as ``file, line``, without each file's header line and without blank lines.

    Line breaks in quoted fields are kept. A double quote that is never closed takes the
    rest of its file into one line.
    """
    scan = _scan(spark, paths)
    opened, across = _open_blocks(scan)
    cut = lambda batches: _lines(batches, opened)
    lines = scan.mapInArrow(cut, _DDL).where("began is null").select("file", "line")
    if across:
        parts = _scan(spark, sorted(across)).mapInArrow(cut, _DDL).where("began is not null")
        whole = F.array_join(F.array_sort(F.collect_list(F.struct("at", "line")))["line"], "\n")
        lines = lines.unionByName(parts.groupBy("file", "began").agg(whole.alias("line")).select("file", "line"))
    return lines.select("file", F.regexp_replace("line", r"\r$", "").alias("line")).where("line != ''")


def field_count(line: Column) -> Column:
    """How many fields a line has; commas in double quotes separate none."""
    plain = F.regexp_replace(line, r'"[^"]*"', "")
    return F.length(plain) - F.length(F.replace(plain, F.lit(","), F.lit(""))) + 1


def split_fields(line: Column, names: Sequence[str]) -> Column:
    """The fields of a line as a struct of texts, empty ones as null.

    The parsed line is bound to a name, or it would be parsed anew for each field.
    """
    options = {"quote": '"', "escape": '"', "multiLine": "true"}
    fields = F.from_csv(line, ", ".join(f"`{name}` string" for name in names), options)
    filled = lambda parsed: F.struct(*[F.nullif(parsed[name], F.lit("")).alias(name) for name in names])
    return F.get(F.transform(F.array(fields), filled), 0)
