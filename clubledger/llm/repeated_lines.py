"""Lines that stand in many documents, such as menus and licence notes, found with two Bloom filters.

One filter holds the lines seen once, the other those seen again. A line that
misses the second filter stands in one document only and never leaves its task.
The others, and the few that the filter mistakes for repeats, are shuffled and
counted by their text, so that the filters decide about cost, never about results.

The filters have a fixed size. Tasks send them the slots that their own lines
fill, a few bytes for every line, and only the finished second filter passes
through the driver. In a corpus with many more lines than slots, more lines
are counted that need not be.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ..operators.common import join_spread
from .common import KEY, document_key, read, written

#: Slots of each filter, and the pieces that they are merged in.
SLOTS = 1 << 28
PIECES = 64
SENT = "piece int, once binary, again binary"


def line_keys(text: str | None) -> list[bytes]:
    """Every line of a text without blanks at its ends and with A-Z in lower case."""
    return [line.strip() for line in (text or "").encode().lower().split(b"\n")]


def slots_of(keys: list[bytes], slots: int) -> np.ndarray:
    """The two slots of every key, one row each."""
    hashes = np.fromiter(map(xxh64_intdigest, keys), np.uint64, len(keys))
    return np.stack([hashes % np.uint64(slots), (hashes >> np.uint64(32)) % np.uint64(slots)]).astype(np.int64)


def filled_slots(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The slots that each batch of documents fills once and more than once, by piece of ``size`` slots."""
    for batch in batches:
        keys = [key for text in batch["text"].to_pylist() for key in set(line_keys(text)) if key]
        slots, times = np.unique(slots_of(keys, size * PIECES), return_counts=True)
        cuts = np.searchsorted(slots, np.arange(1, PIECES) * size)
        parts = list(zip(np.split((slots % size).astype(np.uint32), cuts), np.split(times > 1, cuts)))
        yield pa.record_batch([pa.array(range(PIECES), pa.int32()),
                               pa.array([part[~again].tobytes() for part, again in parts], pa.binary()),
                               pa.array([part[again].tobytes() for part, again in parts], pa.binary())],
                              ["piece", "once", "again"])


def merged_filters(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The second filter of every piece, from the slots of all tasks as they stream in."""
    filters: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for piece, once, again in zip(*(column.to_pylist() for column in batch.columns)):
            if piece not in filters:
                filters[piece] = np.zeros(size, bool), np.zeros(size, bool)
            seen, repeated = filters[piece]
            once, again = np.frombuffer(once, np.uint32), np.frombuffer(again, np.uint32)
            repeated[once[seen[once]]] = True
            repeated[again] = True
            seen[once] = seen[again] = True
    yield pa.record_batch([pa.array(list(filters), pa.int32()),
                           pa.array([np.packbits(repeated).tobytes() for _, repeated in filters.values()], pa.binary())],
                          ["piece", "bits"])


def repeat_filter(docs: DataFrame, slots: int) -> np.ndarray:
    """One bit per slot, set where lines of two documents met."""
    size = slots // PIECES
    sent = docs.select("text").mapInArrow(partial(filled_slots, size), SENT).repartition("piece")
    bits = np.zeros((PIECES, size // 8), np.uint8)
    for piece, part in sent.mapInArrow(partial(merged_filters, size), "piece int, bits binary").collect():
        bits[piece] = np.frombuffer(part, np.uint8)
    return bits.ravel()


def suspected_lines(docs: DataFrame, slots: int) -> DataFrame:
    """``(id, text_hash, place, line, first)`` of every line that the filter takes for a repeat.

    ``first`` is 1 where the document has the line for the first time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(repeat_filter(docs, slots))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [line_keys(text) for text in batch["text"].to_pylist()]
            sizes = np.fromiter(map(len, keys), np.int64, len(keys))
            lines = list(chain.from_iterable(keys))
            at = slots_of(lines, slots)
            hit = np.flatnonzero((shared.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).all(axis=0))
            of = np.repeat(np.arange(len(sizes)), sizes)[hit]
            seen: set[tuple[int, bytes]] = set()
            found = [(doc, at, lines[at]) for doc, at in zip(of.tolist(), hit.tolist()) if lines[at]]
            first = [(doc, line) not in seen and not seen.add((doc, line)) for doc, _, line in found]
            of = np.array([doc for doc, _, _ in found], np.int64)
            places = np.array([at for _, at, _ in found], np.int64) - (np.cumsum(sizes) - sizes)[of]
            yield pa.record_batch([batch["id"].take(of), batch["text_hash"].take(of), pa.array(places, pa.int32()),
                                   pa.array([line for _, _, line in found], pa.binary()), pa.array(first).cast(pa.int64())],
                                  ["id", "text_hash", "place", "line", "first"])

    return docs.select(*document_key(), "text").mapInArrow(
        suspects, "id long, text_hash long, place int, line binary, first long")


def without_lines(texts: pd.Series, dropped: pd.Series) -> pd.Series:
    kept = []
    for text, places in zip(texts, dropped):
        if places is not None:
            gone = set(places)
            text = "\n".join(line for i, line in enumerate((text or "").split("\n")) if i not in gone)
        kept.append(text)
    return pd.Series(kept, dtype=object)


def find_repeated_lines(docs: DataFrame, documents: int = 10, keep_first: bool = False, slots: int = SLOTS) -> DataFrame:
    """``(id, text_hash, dropped)``: the places of repeated lines, for documents that have any.

    A line is repeated if ``documents`` or more hold it, blanks at its ends and
    the case of A-Z aside; empty lines never are. Each row of ``docs`` counts as
    a document. With ``keep_first``, the one with the least id keeps the line.
    """
    suspects = written(suspected_lines(docs, slots), "suspected-lines")
    common = suspects.groupBy("line").agg(F.sum("first").alias("documents"), F.min(F.struct(*KEY)).alias("owner"))
    found = join_spread(suspects, common.where(F.col("documents") >= documents), "line", "id")
    if keep_first:
        found = found.where(F.struct(*KEY) != F.col("owner"))
    return found.groupBy(*KEY).agg(F.collect_list("place").alias("dropped"))


def drop_repeated_lines(docs: DataFrame, documents: int = 10, keep_first: bool = False, slots: int = SLOTS) -> DataFrame:
    """``docs`` without repeated lines, and the number of ``dropped_lines``.

    ``slots`` is the size of each filter. Texts that lose no line stay as they are, null and empty ones included. A
    text of repeated lines alone becomes empty. Rows that agree in id and text
    are treated alike.
    """
    found = find_repeated_lines(docs, documents, keep_first, slots)
    rows = docs.select(F.struct("*").alias("doc"), *document_key()).join(found, KEY, "left")
    text = F.pandas_udf(without_lines, "string")("doc.text", "dropped")
    return rows.select(*(text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns if c != "dropped_lines"),
                       F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("dropped_lines"))


def documents_without_common_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every document without the lines that ten or more documents share."""
    docs = read(spark, path, "documents").select(
        "doc_id", "text", F.size(F.split(F.coalesce("text", F.lit("")), F.lit("\n"), F.lit(-1))).cast("long").alias("n_lines"))
    kept = drop_repeated_lines(docs)
    return kept.select("doc_id", "n_lines", F.col("dropped_lines").alias("n_dropped"),
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
