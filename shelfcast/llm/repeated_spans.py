"""Remove byte strings of a set length that an earlier document already holds.

Sending every position of every text through a shuffle would cost many times the input.  So
each text is reduced to anchors first: in every run of bytes as long as the length sought, the
short string with the smallest hash.  Equal runs have equal anchors, so only around anchors
that another document shares can anything be repeated.  There, the suffixes that start before
the anchor are sorted by polynomial hashes of their first bytes and compared byte by byte where
the hashes agree; the earliest document of each group of equal ones keeps its copy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shelfcast.llm.scratch import Scratch
from shelfcast.llm.text_blocks import blocks, mixed, prefix_hashes, range_hashes

LENGTH = 50
ANCHOR = 18                     # bytes of an anchor
REACH = LENGTH - ANCHOR         # a repeated string starts at most so far before its anchor
POSITION_BITS = 28              # texts must be shorter than 2**28 bytes
ENTRIES_PER_GROUP = 1 << 20
RECORD_SIZE = 5                 # of an anchor with the bytes around it, in index entries
RECORDS_AT_ONCE = 20_000        # anchors whose surroundings are compared at a time
TEXTS_AT_ONCE = 1_000
KNOWN_AT_ONCE = 1 << 17         # anchors in a row of those that need no comparison
WITNESS = -1                    # position of an anchor that only tells others of its hash that they are shared


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of all texts, in order."""
    n = len(data) - ANCHOR + 1
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    if len(data) >= 1 << POSITION_BITS:
        raise ValueError(f"a text of {len(data)} bytes is too long; texts must be shorter than {1 << POSITION_BITS}")
    at = np.arange(n)
    hashes = range_hashes(prefix_hashes(data), at, at + ANCHOR)
    low = np.uint64((1 << POSITION_BITS) - 1)
    least = (hashes & ~low) | at.astype(np.uint64)      # of equal strings, the first is the anchor
    width = 1
    while 2 * width <= REACH + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = REACH + 1 - width
    if rest:
        least = np.minimum(least[:-rest], least[rest:])
    inside = np.zeros(len(data) + 1, np.int32)          # strings must not run into the next text
    lengths = np.diff(offsets)
    full = lengths >= LENGTH
    np.add.at(inside, offsets[:-1][full], 1)
    np.add.at(inside, offsets[1:][full] - LENGTH + 1, -1)
    chosen = (least & low).astype(np.int64)[np.cumsum(inside)[:len(least)] > 0]
    chosen = chosen[np.concatenate([[True], chosen[1:] != chosen[:-1]])] if len(chosen) else chosen
    chosen = np.unique(chosen)
    return chosen, hashes[chosen]


def _group_of(hashes: np.ndarray, n_groups: int) -> np.ndarray:
    """Groups of even size: anchors have small hashes, so those are spread again first."""
    return ((mixed(hashes) >> np.uint64(40)) * np.uint64(n_groups) >> np.uint64(24)).astype(np.int32)


def _known_shared(hashes: np.ndarray, doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchors whose hash several of these documents have, and the first one of each such hash."""
    order = np.lexsort((doc_ids, hashes))
    if not len(order):
        return order, order
    starts = np.flatnonzero(np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]]))
    ends = np.concatenate([starts[1:], [len(order)]])
    several = doc_ids[order[starts]] != doc_ids[order[ends - 1]]
    return order[np.repeat(several, ends - starts)], order[starts[several]]


def _anchor_rows(n_groups: int):
    """Rows of (group, hashes, doc_ids, positions) with many anchors each.

    Anchors that documents of one batch share are known to be so: they go to groups below 0, spread
    evenly, and a single witness of each goes to the group of its hash.  So a passage in a third of
    all documents adds one anchor a batch to that group, not one a document.
    """
    def run(batches):
        for batch in batches:
            found = []
            ids = batch.column(0).cast(pa.int64()).to_numpy(zero_copy_only=False)
            for first, data, offsets in blocks(batch.column(1)):
                at, hashes = anchors(data, offsets)
                text = np.searchsorted(offsets, at, side="right") - 1
                found.append((hashes, ids[first + text].astype(np.int64), (at - offsets[text]).astype(np.int32)))
            if not found:
                continue
            hashes, doc_ids, positions = (np.concatenate(part) for part in zip(*found))
            known, witnesses = _known_shared(hashes, doc_ids)
            for part in (known[at:at + KNOWN_AT_ONCE] for at in range(0, len(known), KNOWN_AT_ONCE)):
                spread = -1 - int(mixed(hashes[part[:1]] ^ doc_ids[part[:1]].astype(np.uint64))[0] % np.uint64(n_groups))
                yield _anchor_message(spread, hashes[part], doc_ids[part], positions[part])
            rest = np.ones(len(hashes), bool)
            rest[known] = False
            hashes = np.concatenate([hashes[rest], hashes[witnesses]])
            doc_ids = np.concatenate([doc_ids[rest], doc_ids[witnesses]])
            positions = np.concatenate([positions[rest], np.full(len(witnesses), WITNESS, np.int32)])
            group = _group_of(hashes, n_groups)
            order = np.argsort(group, kind="stable")
            cuts = np.searchsorted(group[order], np.arange(n_groups + 1))
            hashes, doc_ids, positions = hashes[order], doc_ids[order], positions[order]
            for g in np.flatnonzero(np.diff(cuts)):
                a, b = cuts[g], cuts[g + 1]
                yield _anchor_message(g, hashes[a:b], doc_ids[a:b], positions[a:b])
    return run


def _anchor_message(group: int, *values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([group], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in values)],
                                      names=["group_no", "hashes", "doc_ids", "positions"])


def _shared(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document, the positions and hashes of its anchors that another document has as well."""
    parts = [[], [], []]
    for batch in batches:
        for part, name, kind in zip(parts, ("hashes", "doc_ids", "positions"), (np.uint64, np.int64, np.int32)):
            part += [np.frombuffer(v.as_buffer(), kind) for v in batch.column(batch.schema.get_field_index(name))]
    hashes, doc_ids, positions = map(np.concatenate, parts)
    if key[0].as_py() >= 0:
        kept, _ = _known_shared(hashes, doc_ids)
        kept = kept[positions[kept] != WITNESS]
        hashes, doc_ids, positions = hashes[kept], doc_ids[kept], positions[kept]
    order = np.argsort(doc_ids, kind="stable")
    hashes, doc_ids, positions = hashes[order], doc_ids[order], positions[order]
    ids, first = np.unique(doc_ids, return_index=True)
    cuts = np.concatenate([first, [len(doc_ids)]])
    yield pa.RecordBatch.from_arrays([pa.array(ids), *(pa.array([x[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()) for x in (positions, hashes))],
                                     names=["doc_id", "positions", "hashes"])


def _packed(batches):
    codec = pa.Codec("zstd", 3)
    for batch in batches:
        texts = [t.as_buffer() if t.is_valid else pa.py_buffer(b"") for t in batch.column(1).cast(pa.large_binary())]
        yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
                                          pa.array([codec.compress(t, asbytes=True) for t in texts], pa.binary())], names=["doc_id", "size", "packed"])


def _surroundings(n_groups: int):
    """Each shared anchor with the bytes around it, many to a row.

    Within a thousand texts, of equal surroundings only those in the earliest document go on; the others
    are repeated for certain, and go on as spans, in groups below 0.
    """
    def run(batches):
        codec = pa.Codec("zstd", 3)
        for batch in (whole.slice(at, TEXTS_AT_ONCE) for whole in batches for at in range(0, whole.num_rows, TEXTS_AT_ONCE)):
            rows, spans = [], []
            seen: dict[tuple[int, bytes, int], int] = {}
            order = np.argsort(batch.column(0).to_numpy())
            for i in order.tolist():
                doc_id = batch.column(0)[i].as_py()
                text = codec.decompress(batch.column(2)[i].as_buffer(), batch.column(1)[i].as_py(), asbytes=True)
                positions = np.concatenate([np.frombuffer(v.as_buffer(), np.int32) for v in batch.column(3)[i].values])
                hashes = np.concatenate([np.frombuffer(v.as_buffer(), np.uint64) for v in batch.column(4)[i].values])
                for at, value in zip(positions.tolist(), hashes.tolist()):
                    start = max(0, at - REACH)
                    around = text[start:at + LENGTH]
                    name = (value, around, at - start)
                    if seen.setdefault(name, doc_id) < doc_id:
                        spans.append((doc_id, start, start + len(around)))
                    elif seen[name] == doc_id:
                        rows.append((value, doc_id, start, at - start, around))
            if spans:
                yield _span_message(n_groups, *_merged(*map(np.array, zip(*spans))))
            for g, members in _by_group(rows, n_groups):
                yield _message(g, members)
    return run


def _by_group(rows, n_groups: int):
    groups: dict[int, list] = {}
    for g, row in zip(_group_of(np.array([row[0] for row in rows], np.uint64), n_groups).tolist(), rows):
        groups.setdefault(g, []).append(row)
    return groups.items()


FIELDS = "group_no int, hashes binary, doc_ids binary, starts binary, befores binary, lengths binary, bytes binary"
NAMES = [field.split()[0] for field in FIELDS.split(", ")]


def _message(group: int, rows) -> pa.RecordBatch:
    hashes, ids, starts, before, around = zip(*rows)
    values = [np.array(hashes, np.uint64), np.array(ids, np.int64), np.array(starts, np.int32), np.array(before, np.int32), np.array([len(a) for a in around], np.int32)]
    return pa.RecordBatch.from_arrays([pa.array([group], pa.int32()), *(pa.array([v.tobytes()], pa.binary()) for v in values), pa.array([b"".join(around)], pa.binary())], names=NAMES)


def _span_message(n_groups: int, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    """Spans that need no comparison, in the columns of records without surroundings."""
    spread = -1 - int(mixed(ids[:1].astype(np.uint64))[0] % np.uint64(n_groups))
    nothing = np.zeros(0, np.uint8)
    values = [nothing, ids.astype(np.int64), starts.astype(np.int32), nothing, (ends - starts).astype(np.int32), nothing]
    return pa.RecordBatch.from_arrays([pa.array([spread], pa.int32()), *(pa.array([v.tobytes()], pa.binary()) for v in values)], names=NAMES)


def _merged(ids, starts, ends):
    """Spans of each document, joined where they touch or overlap."""
    order = np.lexsort((starts, ids))
    ids, starts, ends = ids[order], starts[order], ends[order]
    # Shifting documents apart lets one running maximum serve them all.
    number = np.cumsum(np.concatenate([[0], (ids[1:] != ids[:-1]).astype(np.int64)])) << 40
    reach = np.maximum.accumulate(ends + number)
    new = np.concatenate([[True], starts[1:] + number[1:] > reach[:-1]])
    first = np.flatnonzero(new)
    return ids[first], starts[first], np.maximum.reduceat(ends + number, first) - number[first]


def repeated(ids, before, lengths, data) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes, as (record, offset in it), whose first ``LENGTH`` bytes an earlier document has too.

    ``data`` holds the records' bytes; each record surrounds an anchor that starts ``before``
    bytes into it.  Suffixes start at the anchor or up to ``REACH`` bytes before it.
    """
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    prefix = prefix_hashes(data)
    count = np.maximum(np.minimum(before, lengths - LENGTH) + 1, 0)
    record = np.repeat(np.arange(len(ids)), count)
    offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    at = bounds[:-1][record] + offset
    value = range_hashes(prefix, at, at + LENGTH)
    order, leader = _earliest(value, ids[record])
    hit = order[ids[record[order]] > ids[record[leader]]]
    first = np.empty(len(order), np.int64)
    first[order] = leader
    for part in np.array_split(hit, len(hit) // 100_000 + 1):
        if (_strings(data, at[part]) != _strings(data, at[first[part]])).any():
            # Different strings share a hash: number them by their bytes instead.
            _, value = np.unique(_strings(data, at), return_inverse=True)
            order, leader = _earliest(value, ids[record])
            hit = order[ids[record[order]] > ids[record[leader]]]
            break
    return record[hit], offset[hit]


def _strings(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(data[at[:, None] + np.arange(LENGTH)]).view(f"V{LENGTH}").ravel()


def _earliest(value: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows in the order of their values, and for each of them the row with its value and the smallest id."""
    order = np.lexsort((ids, value))
    first = np.flatnonzero(np.concatenate([[True], value[order][1:] != value[order][:-1]])) if len(value) else np.zeros(0, np.int64)
    return order, order[np.repeat(first, np.diff(np.concatenate([first, [len(value)]])))]


def _compare(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = [[] for _ in range(6)]
    for batch in batches:
        for part, name, kind in zip(parts, NAMES[1:7], (np.uint64, np.int64, np.int32, np.int32, np.int32, np.uint8)):
            part += [np.frombuffer(v.as_buffer(), kind) for v in batch.column(batch.schema.get_field_index(name))]
    hashes, ids, starts, before, lengths, data = map(np.concatenate, parts)
    if key[0].as_py() < 0:
        begin = starts.astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids, begin, begin + lengths)], names=["doc_id", "start", "end"])
        return
    bounds = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    order = np.argsort(hashes, kind="stable")
    # Anchors are compared with equal ones only, so a part can end wherever the hash changes.
    ends = np.concatenate([np.flatnonzero(hashes[order][1:] != hashes[order][:-1]) + 1, [len(order)]])
    first = 0
    while first < len(order):
        last = int(ends[min(np.searchsorted(ends, first + RECORDS_AT_ONCE), len(ends) - 1)])
        part = order[first:last]
        size = lengths[part].astype(np.int64)
        near = data[np.repeat(bounds[part] - np.cumsum(size) + size, size) + np.arange(size.sum())]
        record, offset = repeated(ids[part], before[part].astype(np.int64), size, near)
        if len(record):
            begin = starts[part][record] + offset
            found = _merged(ids[part][record], begin, begin + LENGTH)
            yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in found], names=["doc_id", "start", "end"])
        first = last


def _cut(batches):
    """Digest of each document after its spans are cut out."""
    codec = pa.Codec("zstd", 3)
    for batch in batches:
        out = []
        for doc_id, size, packed, spans in zip(*(batch.column(i) for i in range(4))):
            text = codec.decompress(packed.as_buffer(), size.as_py(), asbytes=True) if size.as_py() else b""
            found = np.array([(s["start"], s["end"]) for s in spans.as_py() or []], np.int64).reshape(-1, 2)
            kept, end, n_spans = hashlib.sha256(), 0, 0
            if len(found):
                _, starts, ends = _merged(np.zeros(len(found), np.int64), found[:, 0], found[:, 1])
                for a, b in zip(starts.tolist(), ends.tolist()):
                    kept.update(text[end:a])
                    end = b
                n_spans, removed = len(starts), int((ends - starts).sum())
            else:
                removed = 0
            kept.update(text[end:])
            out.append((doc_id.as_py(), len(text), removed, n_spans, kept.hexdigest()))
        columns = list(zip(*out)) or [[]] * 5
        yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.string())],
                                         names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """doc_id, start and end (in bytes) of text that documents with smaller ids hold too.

    Copies of a whole text are one span.  Null texts, texts shorter than ``LENGTH`` bytes and
    rows without an id have none.  Spans of one document may overlap.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "repeated_spans")
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    size = F.octet_length("text").cast("long")
    digests = docs.select("doc_id", size.alias("size"), F.md5(F.col("text").cast("binary")).alias("digest"))
    firsts = digests.groupBy("digest", "size").agg(F.min("doc_id").alias("first"))
    copies = scratch.write(digests.where(F.col("size") >= LENGTH).join(firsts, ["digest", "size"]).where("doc_id > first").select("doc_id", "size"))
    n_bytes = docs.agg(F.sum(size)).first()[0] or 0
    n_groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * n_bytes // REACH // ENTRIES_PER_GROUP)

    shared = (docs.mapInArrow(_anchor_rows(n_groups), "group_no int, hashes binary, doc_ids binary, positions binary")
              .groupBy("group_no").applyInArrow(_shared, "doc_id long, positions binary, hashes binary"))
    shared = (shared.groupBy("doc_id").agg(F.collect_list("positions").alias("positions"), F.collect_list("hashes").alias("hashes"))
              .join(copies.select("doc_id"), "doc_id", "left_anti"))
    around = (docs.mapInArrow(_packed, "doc_id long, size long, packed binary").join(shared, "doc_id")
              .select("doc_id", "size", "packed", "positions", "hashes").mapInArrow(_surroundings(RECORD_SIZE * n_groups), FIELDS))
    compared = around.groupBy("group_no").applyInArrow(_compare, "doc_id long, start long, end long")
    spans = scratch.write(compared.union(copies.select("doc_id", F.lit(0).cast("long").alias("start"), F.col("size").alias("end"))))
    scratch.drop(copies)
    return spans


def cut_repeated(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans and kept_sha256 (of what is left)."""
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return (docs.select("doc_id", "text").mapInArrow(_packed, "doc_id long, size long, packed binary").join(spans, "doc_id", "left")
            .select("doc_id", "size", "packed", "spans")
            .mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"))
