"""Reading CSV files whose quoted text may hold line breaks, each file in many tasks.

A line break ends a record only if an even number of quotes stands before it.
Spark reads a file's lines in blocks, so a first pass counts the quotes of
each block, which tells the blocks that start inside a quoted text. The last
pass joins lines into records. A record belongs to the block it starts in;
where it runs on into the next one, its end is looked up beforehand.
"""

import sys
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Lets workers run the passes below without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK = ["file", "start", "end"]


def _lines(spark: SparkSession, paths) -> DataFrame:
    """Every line, in order within the block of its file that it was read with."""
    start = F.col("_metadata.file_block_start")
    block = [F.col("_metadata.file_path"), start, start + F.col("_metadata.file_block_length")]
    return spark.read.text(paths, lineSep="\n").select("value", *[c.alias(name) for c, name in zip(block, BLOCK)])


def _by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, pa.Array]]:
    """The lines of each batch, cut where another block begins, as (block, lines)."""
    for batch in batches:
        if batch.num_rows:
            start, file = batch.column("start"), batch.column("file")
            other = pc.or_(pc.not_equal(start[1:], start[:-1]), pc.not_equal(file[1:], file[:-1]))
            cuts = [0, *(int(i) + 1 for i in np.flatnonzero(other)), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                yield tuple(batch.column(c)[a].as_py() for c in BLOCK), batch.column("value")[a:b]


def _quoted(lines: pa.Array, before: int) -> np.ndarray:
    """1 for each line whose break lies inside a quoted text, given that of the break ``before`` them."""
    return (np.cumsum(pc.count_substring(lines, '"').to_numpy(zero_copy_only=False)) + before) % 2


def _first_ends(quoted: dict) -> Callable:
    """The pass that finds the lines up to the end of the first record in blocks that start inside a quoted text."""

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        closed = None
        for block, lines in _by_block(batches):
            if quoted[block] and block != closed:
                last = np.flatnonzero(_quoted(lines, 1) == 0)
                closed = block if len(last) else None
                text = "\n".join(lines[: int(last[0]) + 1 if len(last) else len(lines)].to_pylist())
                yield pa.RecordBatch.from_pydict({**{c: [v] for c, v in zip(BLOCK, block)}, "text": [text], "closed": [closed is not None]})

    return ends


def _joined(quoted: dict, ends: dict) -> Callable:
    """The pass that joins lines into records, leaving out each file's header."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, rest, skip, header = None, None, False, False

        def cut_off():
            if block and len(rest):
                text = "\n".join([*rest.to_pylist(), *ends.get(block, [])])
                yield pa.RecordBatch.from_pydict({"record": pa.array([] if header else [text], pa.string())})

        for now, lines in _by_block(batches):
            if now != block:
                yield from cut_off()
                block, rest, skip, header = now, lines[:0], quoted[now], now[1] == 0
            if skip:  # the end of a record that the block before has
                closed = np.flatnonzero(_quoted(lines, 1) == 0)
                skip = not len(closed)
                lines = lines[len(lines) if skip else int(closed[0]) + 1 :]
            lines = pa.concat_arrays([rest, lines])
            last = np.flatnonzero(_quoted(lines, 0) == 0) + 1
            whole = pa.ListArray.from_arrays(pa.array([0, *last], pa.int32()), lines)
            rest = lines[int(last[-1]) if len(last) else 0 :]
            found = pc.binary_join(whole, "\n")
            yield pa.RecordBatch.from_pydict({"record": found[1:] if header else found})
            header = header and not len(last)
        yield from cut_off()

    return records


def csv_records(spark: SparkSession, paths) -> DataFrame:
    """Column ``record``: every record of the files under ``paths`` but their headers, as text."""
    lines = _lines(spark, paths)
    quotes = F.sum(F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit(""))))
    quoted, ends, inside = {}, {}, 0
    for *block, odd in sorted(lines.groupBy(BLOCK).agg(quotes % 2).collect()):  # one row for each block
        inside = inside if block[1] else 0
        quoted[tuple(block)] = bool(inside)
        inside = (inside + odd) % 2
    if any(quoted.values()):
        # Not filtered beforehand: which files are read decides how they are cut into blocks.
        cut, closed = defaultdict(list), {}
        for *block, text, done in lines.mapInArrow(_first_ends(quoted), "file string, start long, end long, text string, closed boolean").collect():
            cut[tuple(block)].append(text)
            closed[tuple(block)] = done
        after = []  # what the record cut off at a block's end goes on with
        for block in reversed(quoted):
            ends[block] = after
            after = cut[block] + ([] if closed[block] else after) if quoted[block] else []
    return lines.mapInArrow(_joined(quoted, ends), "record string").where("record NOT IN ('', '\r')")


def read_csv_records(spark: SparkSession, schema: T.StructType, paths, options: dict) -> DataFrame:
    """The files' records under ``schema``, bound by position; a value that does not parse becomes NULL."""
    record = F.regexp_replace("record", r"\r\z", "")
    row = F.from_csv(record, F.lit(schema.toDDL()), {k: str(v) for k, v in ({"lineSep": "\n"} | options).items()})
    return csv_records(spark, paths).select(row.alias("row")).select("row.*")
