"""Documents with equal texts, found by merging sorted runs of digests in a tree.

Every partition sorts the digests of its texts into a run that holds each digest once,
with the smallest id and the number of rows behind it.  In each round neighbouring
partitions exchange their runs: each takes one range of digests from all of them and
merges what it gets.  The neighbourhoods grow by the fan-in until one spans the table.
A text that fills a third of the table is a single entry of each run, so no round brings
more than a few entries of it together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargepulse.session import materialize

FAN_IN = 16
#: Groups with more than one of so many rows are joined by broadcast; there are fewer of them than this.
LARGE = 1000


def normalised(text: str) -> Column:
    """The text with each run of white space as one blank; a null text is empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _first_of_equals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge consecutive entries of one node whose digests agree in all their bytes."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        if not len(rows):
            continue
        same = [pc.equal(c.slice(1), c.slice(0, len(rows) - 1)).to_numpy() for c in (rows["node"], rows["digest"])]
        first = np.flatnonzero(np.r_[True, ~(same[0] & same[1])])
        at = rows.column_names.index("n")
        merged = rows.take(first).set_column(at, rows.schema.field(at), pa.array(np.add.reduceat(rows["n"].to_numpy(), first)))
        *done, held = merged.slice(0, len(merged) - 1).to_batches() + merged.slice(len(merged) - 1).to_batches()
        yield from done
    if held is not None:
        yield held


def _merged(runs: DataFrame) -> DataFrame:
    """One entry for each digest of a node, that of the smallest id."""
    in_order = runs.sortWithinPartitions("node", "digest", F.col("id").asc_nulls_last(), "row")
    return in_order.mapInArrow(_first_of_equals, runs.schema)


def _exchanged(runs: DataFrame, partitions: int, width: int) -> DataFrame:
    """Runs of ``width`` partitions each, spread by digest over as many partitions."""
    nodes = -(-partitions // width)
    ranges = -(-partitions // nodes)
    lead = F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long")
    node = F.floor(F.shiftright("row", 33) / width)
    return runs.withColumn("node", node).repartitionById(nodes * ranges, (node * ranges + F.shiftright(lead * ranges, 32)).cast("int"))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fan_in: int = FAN_IN) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they agree after every run of white space has become one blank;
    null texts are empty.  Of equal texts the row with the smallest id stays, and its id is
    ``keep_id``.  Rows without id come last.  Of rows that repeat the id too, one stays.
    Other columns of ``docs`` are not read.
    """
    digest = F.unhex(F.sha2(normalised(text_col), 256))
    rows = materialize(docs.select(F.col(id_col).alias("id"), digest.alias("digest"), F.monotonically_increasing_id().alias("row")), "digests")
    total, last = rows.agg(F.count("*"), F.max("row")).first()
    partitions = ((last or 0) >> 33) + 1
    runs = _merged(rows.select(F.shiftright("row", 33).alias("node"), "digest", "id", "row", F.lit(1).cast("long").alias("n")))
    width = 1
    while width == 1 or width < partitions:
        width *= fan_in
        runs = _merged(_exchanged(runs, partitions, width))
    groups = materialize(runs.filter("n > 1").select("digest", F.col("id").alias("keep_id"), F.col("row").alias("keep_row"), "n"), "copy-groups")

    large = F.broadcast(groups.filter(F.col("n") * LARGE > total))
    in_large = rows.join(large, "digest")
    others = rows.join(large, "digest", "left_anti").join(groups.filter(F.col("n") * LARGE <= total), "digest", "left")
    alone = F.col("n").isNull()
    return in_large.unionByName(others).select(
        F.col("id").alias(id_col),
        F.when(alone, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).alias("group_size"),
        (alone | (F.col("row") == F.col("keep_row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
