"""Token counts that follow edits without encoding the whole text again.

A text is cut into segments where a tokenizer never joins what lies on both
sides: before a space that a word follows.  A segment tree over them holds
characters and tokens.  An edit goes down the tree to the segments it touches;
these and their neighbours, whose edges may have changed, are encoded anew,
and the sums above them are updated.
"""

import re
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brigade.llm.token_archive import SLICE_BYTES, ByteEncoder
from brigade.llm.words import text_slices

SEGMENT = 256  # characters of a segment at least, but for the last one
EDGE = re.compile(r" (?=\S)")


def segments(text: str) -> list[str]:
    """The text in pieces; all but the first begin with a space and a word."""
    out, at = [], 0
    while found := EDGE.search(text, at + SEGMENT):
        out.append(text[at : found.start()])
        at = found.start()
    return [*out, text[at:]]


def counts(encoder: ByteEncoder, pieces: list[tuple[str, bool]]) -> np.ndarray:
    """Tokens of pieces of texts; the flag says whether a piece begins its text."""
    # Behind a letter, which is one token, a piece is encoded as it is inside a text.
    found = encoder.ids(pa.array([p if first else "x" + p for p, first in pieces], pa.string()))[1]
    return found - np.array([0 if first else 1 for _, first in pieces], np.int64)


class SegmentTree:
    """Sums of characters and tokens over a text's segments; node k is above 2k and 2k + 1."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums  # shape (2 * leaves, 2)
        self.leaves = len(sums) // 2

    @classmethod
    def build(cls, sizes: list[int], tokens: np.ndarray) -> "SegmentTree":
        leaves = 1 << max(0, len(sizes) - 1).bit_length()
        sums = np.zeros((2 * leaves, 2), np.int64)
        sums[leaves : leaves + len(sizes), 0] = sizes
        sums[leaves : leaves + len(sizes), 1] = tokens
        for node in range(leaves - 1, 0, -1):
            sums[node] = sums[2 * node] + sums[2 * node + 1]
        return cls(sums)

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The segment that holds a character, and where the segment begins."""
        node, begins = 1, 0
        while node < self.leaves:
            left = int(self.sums[2 * node, 0])
            # Past the left half's end, go right if anything is there.
            if place - begins >= left and self.sums[2 * node + 1, 0]:
                node, begins = 2 * node + 1, begins + left
            else:
                node = 2 * node
        return node - self.leaves, begins

    def put(self, leaf: int, size: int, tokens: int) -> None:
        """Set a segment's sums and bring those above it up to date."""
        node = leaf + self.leaves
        change = np.array([size, tokens]) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])


def token_trees(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with ``n_tokens`` and ``tree``, the sums of its segment tree row by row.

    Needs a column ``text``; null is read as empty.  Columns of these names
    are replaced, all others stay.
    """
    docs = docs.drop("n_tokens", "tree")
    text = docs.columns.index("text")
    names = [*docs.columns, "n_tokens", "tree"]

    def run(batches):
        encoder = ByteEncoder(tokenizer)
        for part in chain.from_iterable(text_slices(batch, text, SLICE_BYTES) for batch in batches):
            cut = [segments(t or "") for t in part.column(text).to_pylist()]
            found = counts(encoder, [(p, not k) for own in cut for k, p in enumerate(own)])
            own = np.split(found, np.cumsum([len(c) for c in cut])[:-1])
            trees = [SegmentTree.build([len(p) for p in c], n) for c, n in zip(cut, own, strict=True)]
            columns = [pa.array([t.tokens for t in trees], pa.int64()), pa.array([t.sums.ravel() for t in trees], pa.list_(pa.int64()))]
            yield pa.record_batch([*part.columns, *columns], names)

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{kinds}, n_tokens long, tree array<long>")


def apply_edits(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, n_tokens, edited_tokens, encoded_chars, edited_chars`` of rows with edits.

    ``docs`` comes from ``token_trees`` and has a column ``edits``, an array of
    ``start, stop, new``: characters from start up to stop of the old text are
    replaced by new.  Edits must not overlap; null or no edits change nothing.
    ``encoded_chars`` is how much text had to be encoded.
    """

    def touched(text: str, tree: SegmentTree, edits: list[dict]) -> list[list]:
        """Stretches to encode: first and last segment, their place in the old text, the new text."""
        out: list[list] = []
        size = int(tree.sums[1, 0])
        for edit in sorted(edits, key=lambda e: (e["start"], e["stop"])):
            first, begins = tree.leaf_at(edit["start"])
            last, last_begins = tree.leaf_at(max(edit["start"], edit["stop"] - 1))
            if first:  # the segment before, as the edit may change how its end is split
                first, begins = tree.leaf_at(begins - 1)
            ends = last_begins + int(tree.sums[tree.leaves + last, 0])
            if ends < size:
                last, after = tree.leaf_at(ends)
                ends = after + int(tree.sums[tree.leaves + last, 0])
            if out and begins < out[-1][3]:  # joins the stretch before
                stretch = out[-1]
                stretch[1], stretch[3] = max(stretch[1], last), max(stretch[3], ends)
                stretch[4].append(edit)
            else:
                out.append([first, last, begins, ends, [edit]])
        for stretch in out:
            at, new = stretch[2], []
            for edit in stretch[4]:
                new += [text[at : edit["start"]], edit["new"] or ""]
                at = edit["stop"]
            stretch[4] = "".join([*new, text[at : stretch[3]]])
        return out

    def run(batches):
        encoder = ByteEncoder(tokenizer)
        for part in chain.from_iterable(text_slices(batch, 1, SLICE_BYTES) for batch in batches):
            rows = []
            for text, flat, edits in zip(*(part.column(k).to_pylist() for k in (1, 3, 4)), strict=True):
                tree = SegmentTree(np.array(flat, np.int64).reshape(-1, 2))
                rows.append((tree, touched(text or "", tree, edits or [])))
            found = iter(counts(encoder, [(s[4], s[2] == 0) for _, stretches in rows for s in stretches]).tolist())
            for tree, stretches in rows:
                for first, last, _, _, new in stretches:
                    tree.put(first, len(new), next(found))  # the stretch's first segment takes it all
                    for leaf in range(first + 1, last + 1):
                        tree.put(leaf, 0, 0)
            columns = [[t.tokens for t, _ in rows], [sum(len(s[4]) for s in own) for _, own in rows], [int(t.sums[1, 0]) for t, _ in rows]]
            yield pa.record_batch([part.column(0), part.column(2), *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", "n_tokens", "edited_tokens", "encoded_chars", "edited_chars"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), "n_tokens", "tree", "edits")
    return rows.mapInArrow(run, "doc_id long, n_tokens long, edited_tokens long, encoded_chars long, edited_chars long")
