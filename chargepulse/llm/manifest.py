"""A tree of SHA-256 digests over a table, and the check of single rows against its root.

Every row is a leaf.  The leaves of one group, in the order of their ids, are hashed in
runs of sixteen, these digests again, and so on up to one; the groups' tops are hashed in
the same way to the root.  Rows are checked one by one: the digest of a row as received
is folded up to the root with the digests beside its path.

A parent keeps a copy of its hash state from before each child.  To replace a child it
resumes that state and adds only the new digest and what stands to the right.

Trees are cut into blocks of a few levels.  One task handles one block at a time, so a
group may hold any number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargepulse.llm.ordering import numbered
from chargepulse.session import materialize

FAN = 16
LEVELS = 3
BLOCK = FAN**LEVELS
HEX = 64

PATH = "array<struct<slot: int, children: string>>"


class Parent:
    """A node over up to sixteen digests, with its hash states."""

    def __init__(self, children: bytes):
        self.children, self.before = children, []
        state = sha256()
        for at in range(0, len(children), HEX):
            self.before.append(state.copy())
            state.update(children[at : at + HEX])
        self.digest = state.hexdigest().encode()

    def replaced(self, slot: int, digest: bytes) -> bytes:
        """This node's digest if the child at ``slot`` were ``digest``."""
        state = self.before[slot].copy()
        state.update(digest + self.children[(slot + 1) * HEX :])
        return state.hexdigest().encode()

    def beside(self, slot: int) -> bytes:
        """The other children."""
        return self.children[: slot * HEX] + self.children[(slot + 1) * HEX :]


def _parents(digests: list[str], levels: int) -> list[list[Parent]]:
    """The nodes of up to ``LEVELS`` levels above ``digests``."""
    out, row = [], "".join(digests).encode()
    for _ in range(min(levels, LEVELS)):
        out.append([Parent(row[at : at + FAN * HEX]) for at in range(0, len(row), FAN * HEX)])
        row = b"".join(p.digest for p in out[-1])
    return out


def _climb(parents: list[list[Parent]], at: int) -> Iterator[tuple[int, Parent]]:
    """The slot and the node at each level above the digest at ``at``."""
    for level in parents:
        yield at % FAN, level[at // FAN]
        at //= FAN


def _block_top(nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("at")
    levels = nodes["levels"][0].as_py()
    parents = _parents(nodes["digest"].to_pylist(), levels)
    top = parents[-1][0].digest.decode() if parents else nodes["digest"][0].as_py()
    return pa.table([nodes["tree"].slice(0, 1), [nodes["at"][0].as_py() // BLOCK], [max(0, levels - LEVELS)], [top]], schema=nodes.schema)


def _node_paths(nodes: pa.Table, above: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("at")
    parents = _parents(nodes["digest"].to_pylist(), nodes["levels"][0].as_py())
    rest = above["path"][0].as_py()
    paths = [[{"slot": s, "children": p.children.decode()} for s, p in _climb(parents, i)] + rest for i in range(len(nodes))]
    return pa.table([nodes["tree"], nodes["at"], [above["top"][0].as_py()] * len(nodes), paths], schema=above.schema)


def _by_block(nodes: DataFrame):
    return nodes.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block"))


def _tables(leaves: DataFrame) -> list[DataFrame]:
    """(tree, at, levels, digest) of the leaves, of the blocks' tops and so on, up to one node per tree."""
    out = [leaves]
    height = leaves.agg(F.max("levels")).first()[0] or 0
    while height > 0 or len(out) == 1:
        out.append(materialize(_by_block(out[-1]).applyInArrow(_block_top, leaves.schema), "tree-blocks"))
        height -= LEVELS
    return out


def _paths(tables: list[DataFrame], above: DataFrame) -> DataFrame:
    """(tree, at, top, path) of the first table's nodes; ``above`` has those of the last one's."""
    for nodes in reversed(tables[:-1]):
        above = materialize(_by_block(nodes).cogroup(above.groupBy("tree", "at")).applyInArrow(_node_paths, above.schema), "tree-paths")
    return above


def _levels() -> Column:
    """How often a tree of ``of`` leaves is hashed in runs until one is left."""
    return sum(((F.col("of") > FAN**i).cast("int") for i in range(16)), F.lit(0)).alias("levels")


def row_digest(values: list[Column]) -> Column:
    """SHA-256 over the length and text of each value, ``-`` for a null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def checked_manifest(rows: DataFrame, columns: list[str], received: dict[str, Column], id_col: str = "doc_id", group_col: str = "source") -> DataFrame:
    """One row per row of ``rows``: where it stands in the manifest and whether it is still the same.

    ``columns`` are hashed.  ``received`` tells how some of them read now; the others are
    unchanged.  ``leaf``, ``subroot`` (of the row's group) and ``root`` are digests of the
    original rows, ``proof_sha256`` is that of all digests beside the row's path, and
    ``folded_root`` is the root that follows from the row as received; ``verified`` tells whether
    it is the right one.

    Nulls are values of their own: a null group comes first, and so do null ids in their
    group.  Rows that repeat an id are ordered by their digests.  Other columns are not read.
    """
    leaf = row_digest([F.col(c) for c in columns])
    now = row_digest([received.get(c, F.col(c)) for c in columns])
    listed = rows.select(F.col(group_col).cast("string").alias("tree"), F.col(id_col).alias("id"), leaf.alias("digest"), now.alias("now"))
    leaves = materialize(
        numbered(listed, "tree", [F.col("id"), F.col("digest"), F.col("now")]).select("tree", "at", _levels(), "digest", "id", "now"), "leaves"
    )
    groups = _tables(leaves.select("tree", "at", "levels", "digest"))
    tops = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    tops = materialize(numbered(tops, "tree", [F.col("name")]).select("tree", "at", _levels(), "digest", "name"), "subroots")
    whole = _tables(tops.drop("name"))
    start = whole[-1].select("tree", "at", F.col("digest").alias("top"), F.array().cast(PATH).alias("path"))
    over_tops = tops.select("at", "name", "digest").join(_paths(whole, start).select("at", "path", F.col("top").alias("root")), "at")
    above = _paths(groups[1:], over_tops.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), F.col("digest").alias("top"), "path"))
    root = F.lit(whole[-1].agg(F.max("digest")).first()[0])

    def fold(block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        parents = _parents(block["digest"].to_pylist(), block["levels"][0].as_py())
        path = [(p["slot"], Parent(p["children"].encode())) for p in above["path"][0].as_py()]
        proofs, folded = [], []
        for i, digest in enumerate(block["now"].to_pylist()):
            digest, proof = digest.encode(), sha256()
            for slot, parent in [*_climb(parents, i), *path]:
                proof.update(parent.beside(slot))
                digest = parent.replaced(slot, digest)
            proofs.append(proof.hexdigest())
            folded.append(digest.decode())
        return pa.table([block["id"], block["digest"], [above["top"][0].as_py()] * len(block), proofs, folded], names)

    names = [id_col, "leaf", "subroot", "proof_sha256", "folded_root"]
    kind = f"`{id_col}` {leaves.schema['id'].dataType.simpleString()}, " + ", ".join(f"{n} string" for n in names[1:])
    checked = _by_block(leaves).cogroup(above.groupBy("tree", "at")).applyInArrow(fold, kind)
    return checked.select(id_col, "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"))
