"""Aligns the tokens of two tokenizers on the same texts.

Both tokenizers cut a text into bytes, and wherever a token of each ends at the same
byte, a group of tokens ends.  Tokens of one group are linked.  How many documents hold
two ids linked tells which token of one vocabulary corresponds to which of the other.

Texts are worked on in batches of a few megabytes, as Arrow tables: tokens are the
flattened lists of all documents, running sums of their lengths give their ends, a hash
join of the ends finds the groups, and another one, inside the groups, the links.  Each
batch counts its own documents for each pair of ids, and Spark adds these counts up.
The sums that a batch needs go back to it in one row, ahead of its documents, so no
table of pairs is held whole anywhere.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.storage import for_python, saved
from fleetlens.llm.vocabularies import BYTE_BPE, PIECE_BPE, ByteBpe, piece_bytes

#: Characters of text that are aligned together, at least one document.
BATCH_CHARS = 2_000_000

COUNTED = ["n_a", "n_b", "n_groups", "n_links"]
ALIGNED = (
    "batch long, counts boolean, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "pairs array<long>, times array<long>"
)
_SCHEMA = pa.schema(
    [("batch", pa.int64()), ("counts", pa.bool_()), ("doc_id", pa.int64())]
    + [(c, pa.int64()) for c in COUNTED]
    + [("groups_sha256", pa.string()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))]
)


class Side:
    """The tokens of several documents by one tokenizer: ids, and where each token ends if the texts follow each other."""

    def __init__(self, ids: list[list[int]], vocabulary: Vocabulary):
        self.lists = pa.array(ids, pa.list_(pa.int32()))
        self.vocabulary = vocabulary

    def texts(self) -> pa.Array:
        """The joined bytes of each document's tokens."""
        tokens = self.vocabulary.tokens.take(self.lists.flatten())
        return pc.binary_join(pa.ListArray.from_arrays(self.lists.offsets, tokens), b"")

    def lay_out(self, keep: pa.Array) -> None:
        """Flatten the lists, without those of documents that aren't kept."""
        self.lists = pc.if_else(keep, self.lists, pa.scalar([], self.lists.type)) if not pc.all(keep).as_py() else self.lists
        self.ids = pc.list_flatten(self.lists)
        self.documents = pc.list_parent_indices(self.lists)
        self.ends = pc.cumulative_sum(self.vocabulary.lengths.take(self.ids))

    def cut(self, ends: np.ndarray) -> None:
        """Find the tokens of every group; groups end at ``ends``."""
        self.firsts = np.concatenate([[0], np.searchsorted(self.ends.to_numpy(), ends, "right")]).astype(np.int32)
        self.in_group = np.diff(self.firsts)

    def counted(self, groups: np.ndarray) -> pa.Table:
        """How often each id stands in each of the chosen ``groups``."""
        own = np.repeat(np.arange(len(groups)), self.in_group)
        chosen = groups[own]
        table = pa.table({"group": own[chosen], "id": self.ids.to_numpy()[chosen]})
        return table.group_by(["group", "id"], use_threads=False).aggregate([([], "count_all")])

    def written(self) -> pa.Array:
        """The ids of every group as text."""
        return pc.binary_join(pa.ListArray.from_arrays(self.firsts, self.vocabulary.names.take(self.ids)), ",")


class Vocabulary:
    """Bytes, lengths and written numbers of the tokens."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = pa.array(tokens, pa.binary())
        self.lengths = pa.array([len(t) for t in tokens], pa.int64())
        self.names = pa.array([str(i) for i in range(len(tokens))], pa.string())


def align(texts: list[str | None], a: Side, b: Side) -> tuple[dict[str, np.ndarray | list], pa.Table]:
    """Counts and digest for each text, and a table of the pairs linked in each document and how many links they have."""
    whole = pa.array([None if not t else b" " + t.encode() for t in texts], pa.binary())
    same = pc.fill_null(pc.and_(pc.equal(a.texts(), whole), pc.equal(b.texts(), whole)), False)
    for side in (a, b):
        side.lay_out(same)
    both = pa.table({"end": a.ends}).join(pa.table({"end": b.ends}), "end", join_type="inner", use_threads=False)
    ends = np.sort(both["end"].to_numpy())
    for side in (a, b):
        side.cut(ends)
    document = a.documents.to_numpy()[a.firsts[1:] - 1]
    # Most groups have one token of each tokenizer; the others are joined with each other.
    single = (a.in_group == 1) & (b.in_group == 1)
    links = a.counted(~single).join(b.counted(~single), "group", join_type="inner", right_suffix="_b", use_threads=False)
    one_each = [side.ids.to_numpy()[side.firsts[:-1][single]] for side in (a, b)]
    id_a, id_b = (np.concatenate([own, links[c].to_numpy()]).astype(int) for own, c in zip(one_each, ("id", "id_b")))
    linked = pa.table({
        "document": np.concatenate([document[single], document[links["group"].to_numpy()]]),
        "pair": id_a * len(b.vocabulary.tokens) + id_b,
        "times": np.concatenate([np.ones(single.sum(), int), pc.multiply(links["count_all"], links["count_all_b"]).to_numpy()]),
    })
    pairs = linked.group_by(["document", "pair"], use_threads=False).aggregate([("times", "sum")])
    pairs = pairs.sort_by([("document", "ascending"), ("pair", "ascending")])
    groups = np.bincount(document, minlength=len(texts))
    offsets = np.concatenate([[0], np.cumsum(groups)]).astype(np.int32)
    written = pc.binary_join(pa.ListArray.from_arrays(offsets, pc.binary_join_element_wise(a.written(), b.written(), "|")), ";")
    found = {
        "n_a": pc.list_value_length(a.lists).to_numpy(),
        "n_b": pc.list_value_length(b.lists).to_numpy(),
        "n_groups": groups,
        "n_links": np.bincount(pairs["document"].to_numpy(), pairs["times_sum"].to_numpy(), len(texts)).astype(int),
        "groups_sha256": [hashlib.sha256(w.as_buffer()).hexdigest() if n else "" for w, n in zip(written, groups)],
    }
    return found, pairs


def aligned(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Aligned documents, with the pairs of ids that are linked in each and how often; and for each batch of documents
    one row (``counts``) with the number of its documents that hold a pair."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        bytewise = ByteBpe(os.path.join(folder, BYTE_BPE))
        pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_BPE))
        vocabularies = Vocabulary(bytewise.token_bytes), Vocabulary(piece_bytes(pieces))
        number = TaskContext.get().partitionId() << 33

        def rows(ids: list, texts: list) -> pa.RecordBatch:
            filled = [t or "" for t in texts]
            a = Side([bytewise.encode(" " + t, special=False) for t in filled], vocabularies[0])
            b = Side(pieces.encode(filled, num_threads=1), vocabularies[1])
            found, pairs = align(texts, a, b)
            per_document = np.bincount(pairs["document"].to_numpy(), minlength=len(texts))
            held = pairs.group_by("pair", use_threads=False).aggregate([([], "count_all")])
            offsets = np.concatenate([[0], np.cumsum([*per_document, len(held)])]).astype(np.int32)
            listed = lambda own, all_: pa.ListArray.from_arrays(offsets, pa.concat_arrays([*own.chunks, *all_.chunks]))
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([number] * (len(texts) + 1), pa.int64()),
                    pa.array([False] * len(texts) + [True]),
                    pa.array([*ids, None], pa.int64()),
                    *[pa.array([*found[c], None], pa.int64()) for c in COUNTED],
                    pa.array([*found["groups_sha256"], None], pa.string()),
                    listed(pairs["pair"], held["pair"]),
                    listed(pairs["times_sum"], held["count_all"]),
                ],
                schema=_SCHEMA,
            )

        ids, texts, chars = [], [], 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids.append(doc)
                texts.append(text)
                chars += len(text or "")
                if chars >= BATCH_CHARS:
                    yield rows(ids, texts)
                    ids, texts, chars, number = [], [], 0, number + 1
        if ids:
            yield rows(ids, texts)

    return for_python(docs).select("doc_id", "text").mapInArrow(run, ALIGNED)


def pair_counts(found: DataFrame, size_b: int) -> DataFrame:
    """How many documents hold each pair of ids linked, and whether no other pair of its first id has more: pair, held, best."""
    counts = found.where("counts").select(F.inline(F.arrays_zip("pairs", "times"))).groupBy(F.col("pairs").alias("pair")).agg(F.sum("times").alias("held"))
    # One id has at most as many pairs as the other vocabulary has tokens.
    of_first = Window.partitionBy(F.floor(F.col("pair") / size_b))
    return counts.withColumn("best", F.col("held") == F.max("held").over(of_first))


def alignment_report(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens, groups and links of every document, and how common its links are in all of ``docs``.

    ``n_best`` counts the links whose pair is the most common of its first id, ties included; ``count_sum`` adds
    up, over all links, the number of documents that hold the pair linked; ``groups_sha256`` is the digest of the
    groups written as ids.  A text that is null or empty, or that one of the tokenizers changes, has no tokens.
    Repeated rows count as documents of their own."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    size_b = _size_of_pieces(folder)
    found = saved(aligned(docs, folder), "aligned")
    wanted = found.where("counts").select("batch", F.explode("pairs").alias("pair"))
    known = wanted.join(pair_counts(found, size_b), "pair").groupBy("batch").agg(F.collect_list(F.struct("pair", "held", "best")).alias("known"))
    first = known.select(F.col("batch"), F.lit(True).alias("counts"), "known")
    rows = found.where("not counts").unionByName(first, allowMissingColumns=True)
    rows = rows.repartition("batch").sortWithinPartitions("batch", F.col("counts").desc())

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = held = best = np.zeros(0, int)
        for batch in batches:
            leads = np.flatnonzero(batch["counts"].to_numpy(zero_copy_only=False))
            edges = np.unique([0, *leads, len(batch)])
            for start, end in zip(edges[:-1], edges[1:]):
                if start in leads:
                    known = batch["known"][start].values
                    order = np.argsort(known.field("pair").to_numpy())
                    pairs, held, best = (known.field(c).to_numpy(zero_copy_only=False)[order] for c in ("pair", "held", "best"))
                    start += 1
                part = batch.slice(start, end - start)
                if len(part):
                    own, times = part["pairs"].flatten().to_numpy(), part["times"].flatten().to_numpy()
                    at = np.searchsorted(pairs, own)
                    document = pc.list_parent_indices(part["pairs"]).to_numpy()
                    sums = [np.zeros(len(part), int) for _ in range(2)]
                    for into, value in zip(sums, (times * best[at], times * held[at])):
                        np.add.at(into, document, value)
                    yield pa.RecordBatch.from_arrays(
                        [*[part[c] for c in ("doc_id", *COUNTED)], *map(pa.array, sums), part["groups_sha256"]],
                        names=["doc_id", *COUNTED, "n_best", "count_sum", "groups_sha256"],
                    )

    columns = ", ".join(f"{c} long" for c in ["doc_id", *COUNTED, "n_best", "count_sum"]) + ", groups_sha256 string"
    return rows.select("counts", "known", "pairs", "times", "doc_id", *COUNTED, "groups_sha256").mapInArrow(add_up, columns)


def _size_of_pieces(folder: str) -> int:
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_BPE)).get_piece_size()
