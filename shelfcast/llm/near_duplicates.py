"""Documents whose sets of word shingles overlap by a set share, found exactly.

Sets of similar size fall into one band.  Hashing cuts the universe of shingles into the band's
segments; two linked sets differ in at most H shingles, so of H + 1 + Z segments at least Z + 1
are equal in both.  Each set is indexed under the content of its segments but for the Z that
are most frequent in the corpus: both sets rank equal segments alike, so at least one shared
entry remains.  Where sets are so small that few segments would hold a shingle each, a single
segment is indexed together with every version of it that lacks one shingle, which finds two
sets that differ in one.  Documents that meet under an entry are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shelfcast.llm.components import components
from shelfcast.llm.scratch import Scratch
from shelfcast.llm.text_blocks import LOWER, SPACE, blocks, mixed, prefix_hashes, range_hashes, words

SKETCH_BITS = 22            # counters of shingle frequency: 16 MB whatever the corpus
PARITY_BITS = 1024          # per document, to rule pairs out without their texts
KEYS_PER_GROUP = 1 << 20    # index entries that one group of a shuffle holds on average
PARITY_ROWS, PARITY_COLUMNS = 32, 1024      # members whose parity bits are compared at a time
MEMBERS_PER_GROUP = 1 << 15 # members of meetings that one group of a shuffle holds on average
CROWD = 1 << 20             # an entry whose shingles all occur so much more often than usual is dealt over all groups
MEMBERS_TOGETHER = 1 << 12  # members of a larger meeting are dealt over several tasks
ENTRIES_AT_ONCE = 1 << 20   # index entries that a task sorts by group
KEY_BYTES = 5               # of a key within its group; entries that agree by chance are compared and told apart
HASH_BITS = 50


@dataclass(frozen=True)
class Similarity:
    """Least Jaccard similarity, as ``part`` / ``whole``, and words per shingle."""
    part: int = 75
    whole: int = 100
    words: int = 5


@dataclass(frozen=True)
class Band:
    """Sizes of the smaller set of a pair, and how its universe is cut."""
    low: int
    high: int
    segments: int
    dropped: int
    neighbours: bool        # one segment, indexed with its one-shingle deletions


def band_of(low: int, high: int, like: Similarity) -> Band:
    larger = high * like.whole // like.part
    differ = (high + larger) * (like.whole - like.part) // (like.whole + like.part)
    # Two segments of such sets cost two entries, but entries of a shingle or two meet too many
    # others; one segment with its deletions costs one entry per shingle.
    if differ == 1 and low >= 3:
        return Band(low, high, 1, 0, True)
    # Twice the segments that are indexed: room to leave out empty and frequent ones.
    spare = 0 if differ == 0 else differ + 1
    return Band(low, high, differ + 1 + spare, spare, False)


def bands(largest: int, like: Similarity) -> list[Band]:
    """Bands from 1 up to ``largest``; they start where small sets may differ in one more shingle."""
    out, low = [], 1
    while low <= largest:
        high = {1: 2, 3: 5}.get(low, max(low, low * 3 // 2 - 1))
        out.append(band_of(low, high, like))
        low = high + 1
    return out


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, ascending within it, and each text's range.

    A text of fewer words is one shingle, a text without words none.
    """
    lower = LOWER[data]
    starts, ends, ranges = words(lower, offsets, SPACE)
    word = range_hashes(prefix_hashes(lower), starts, ends)
    count = np.diff(ranges)
    rows, hashes = [], []
    if len(word) >= n_words:
        joined = word[:len(word) - n_words + 1].copy()
        for i in range(1, n_words):
            joined = joined * np.uint64(0x100000001B3) + word[i:len(word) - n_words + 1 + i]
        owner = np.repeat(np.arange(len(count)), count)
        whole = owner[:len(joined)] == owner[n_words - 1:]
        rows.append(owner[:len(joined)][whole])
        hashes.append(mixed(joined[whole]))
    for i in np.flatnonzero((count > 0) & (count < n_words)):
        joined = np.uint64(count[i])
        for w in word[ranges[i]:ranges[i + 1]]:
            joined = np.uint64((int(joined) * 0x100000001B3 + int(w)) & 0xFFFFFFFFFFFFFFFF)
        rows.append(np.array([i]))
        hashes.append(mixed(np.array([joined])))
    if not rows:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    rows, hashes = np.concatenate(rows), np.concatenate(hashes) >> np.uint64(64 - HASH_BITS)
    out, sizes = [], np.zeros(len(count), np.int64)
    for at in range(0, len(count), 1 << 14):        # the text's number goes above the hash
        near = (rows >= at) & (rows < at + (1 << 14))
        keys = np.unique((rows[near] - at).astype(np.uint64) << np.uint64(HASH_BITS) | hashes[near])
        part = np.bincount((keys >> np.uint64(HASH_BITS)).astype(np.int64), minlength=min(1 << 14, len(count) - at))
        sizes[at:at + len(part)] = part
        out.append(keys & np.uint64((1 << HASH_BITS) - 1))
    return np.concatenate(out), np.concatenate([[0], np.cumsum(sizes)])


def _describe(like: Similarity):
    """Rows (doc_id, n_shingles, set_a, set_b, parity) of all documents, and the task's frequency counters."""
    def run(batches):
        counters = np.zeros(1 << SKETCH_BITS, np.int32)
        names = ["doc_id", "n_shingles", "set_a", "set_b", "parity", "part", "counts"]
        for batch in batches:
            for first, data, offsets in blocks(batch.column(1)):
                hashes, ranges = shingle_sets(data, offsets, like.words)
                met, times = np.unique(hashes >> np.uint64(HASH_BITS - SKETCH_BITS), return_counts=True)
                met = met.astype(np.int64)
                counters[met] = np.minimum(counters[met] + times, 2**31 - 1)
                n = len(ranges) - 1
                digests = []
                for salt in (1, 2):
                    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes + np.uint64(salt)))])
                    digests.append(pa.array((total[ranges[1:]] - total[ranges[:-1]]).view(np.int64)))
                bit = np.repeat(np.arange(n), np.diff(ranges)) * PARITY_BITS + (hashes % np.uint64(PARITY_BITS)).astype(np.int64)
                parity = np.packbits(np.bincount(bit, minlength=n * PARITY_BITS).reshape(n, -1) & 1, axis=1)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, n).cast(pa.int64()), pa.array(np.diff(ranges)), *digests,
                                                  pa.array([row.tobytes() for row in parity], pa.binary()),
                                                  pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], names=names)
        # Only the order of frequencies matters.  Halved, counts of one are zeros, which compress away.
        parts = np.split(counters >> 1, 16)
        yield pa.RecordBatch.from_arrays([*(pa.nulls(16, pa.int64()) for _ in range(4)), pa.nulls(16, pa.binary()), pa.array(range(16), pa.int32()),
                                          pa.array([p.tobytes() for p in parts], pa.binary())], names=names)
    return run


def _add_counters(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        for value in batch.column(batch.schema.get_field_index("counts")):
            total = np.minimum(total + np.frombuffer(value.as_buffer(), np.int32).astype(np.int64), 2**31 - 1)
    yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.astype(np.int32).tobytes()], pa.binary())], names=["part", "counts"])


def index_entries(hashes: np.ndarray, ranges: np.ndarray, chosen: np.ndarray, band: Band, frequency: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index keys of the ``chosen`` texts in one band, the text each belongs to, and how frequent it can be.

    An entry is at most as frequent as its rarest shingle; one without shingles has no such bound.
    """
    sizes = np.diff(ranges)[chosen]
    owner = np.repeat(np.arange(len(chosen)), sizes)
    at = np.repeat(ranges[:-1][chosen] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
    h = hashes[at]
    value = mixed(h + np.uint64(3))
    segment = ((h >> np.uint64(HASH_BITS - 32)) * np.uint64(band.segments) >> np.uint64(32)).astype(np.int64)
    place = owner * band.segments + segment                 # ascending, as hashes are within a text
    n = len(chosen) * band.segments
    bounds = np.concatenate([[0], np.cumsum(np.bincount(place, minlength=n))])
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(value)])
    content = total[bounds[1:]] - total[bounds[:-1]]
    salt = mixed(np.arange(n, dtype=np.uint64) % np.uint64(band.segments) + np.uint64(band.low << 32))
    keys, texts = mixed(content + salt), np.repeat(np.arange(len(chosen)), band.segments)
    often = frequency[(h >> np.uint64(HASH_BITS - SKETCH_BITS)).astype(np.int64)]
    full = np.flatnonzero(bounds[1:] > bounds[:-1])
    seen = np.full(n, 2**31 - 1, np.int64)
    seen[full] = np.minimum.reduceat(often, bounds[full])
    if band.neighbours:
        # Without its only rarest shingle, a set is as frequent as the next one.
        rarest = often == seen[place]
        second = np.minimum.reduceat(np.where(rarest, 2**31 - 1, often), bounds[full])[np.searchsorted(full, place)]
        alone = rarest & (np.bincount(place[rarest], minlength=n)[place] == 1)
        keys = np.concatenate([keys, mixed(content[place] - value + salt[place])])
        return keys, chosen[np.concatenate([texts, owner])], np.concatenate([seen, np.where(alone, second, seen[place])])
    if band.dropped:
        order = np.argsort(seen.reshape(-1, band.segments), axis=1, kind="stable")[:, :band.segments - band.dropped]
        kept = (order + np.arange(len(chosen))[:, None] * band.segments).ravel()
        keys, texts, seen = keys[kept], texts[kept], seen[kept]
    return keys, chosen[texts], seen


def _to_planes(values: np.ndarray, width: int = 8) -> bytes:
    """The ``width`` low bytes of 64-bit values, all first bytes before all second ones.

    Small numbers leave whole runs of zeros, which the shuffle's compression takes out.
    """
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _from_planes(data: pa.Scalar, width: int = 8) -> np.ndarray:
    planes = np.frombuffer(data.as_buffer(), np.uint8).reshape(width, -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :width] = planes.T
    return out.view("<i8").ravel()


def _by_group(keys: np.ndarray, ids: np.ndarray, crowded: np.ndarray, n_groups: int) -> Iterator[pa.RecordBatch]:
    """Index entries as rows (group, crowded, keys, doc_ids) with all that a group has of either kind.

    The key chooses the group; for crowded entries, the document does.
    """
    for kind in (False, True):
        of_kind = crowded == kind
        chooser = mixed(ids[of_kind].astype(np.uint64)) if kind else keys[of_kind]
        yield from _grouped(chooser, keys[of_kind], ids[of_kind], kind, n_groups)


def _grouped(chooser: np.ndarray, keys: np.ndarray, ids: np.ndarray, crowded: bool, n_groups: int) -> Iterator[pa.RecordBatch]:
    group = ((chooser >> np.uint64(40)) * np.uint64(n_groups) >> np.uint64(24)).astype(np.int32)
    order = np.argsort(group, kind="stable")
    cuts = np.searchsorted(group[order], np.arange(n_groups + 1))
    keys, ids = keys[order], ids[order]
    for at in np.flatnonzero(np.diff(cuts)):
        a, b = cuts[at], cuts[at + 1]
        yield pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([crowded]), pa.array([_to_planes(keys[a:b], KEY_BYTES)], pa.binary()),
                                          pa.array([_to_planes(ids[a:b])], pa.binary())], names=["group_no", "crowded", "keys", "doc_ids"])


def _index(like: Similarity, frequency: np.ndarray, all_bands: list[Band], n_groups: int, crowd: int):
    """Index entries by group: rows of (group, crowded, keys, doc_ids) with many entries each."""
    def run(batches):
        seen: set[int] = set()      # sets met in this task: further copies have the same entries
        for batch in batches:
            keys, ids, crowded = [], [], []
            doc_ids = batch.column(0).cast(pa.int64())
            for first, data, offsets in blocks(batch.column(1)):
                hashes, ranges = shingle_sets(data, offsets, like.words)
                sizes = np.diff(ranges)
                total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes + np.uint64(1)))])
                own = doc_ids.slice(first, len(sizes))
                fresh = np.array([d is not None for d in own.to_pylist()]) & (sizes > 0)
                for i, digest in enumerate((total[ranges[1:]] - total[ranges[:-1]]).tolist()):
                    if fresh[i]:
                        fresh[i] = digest not in seen
                        seen.add(digest)
                own = own.fill_null(0).to_numpy()
                for band in all_bands:
                    # A set meets sets of its own band, and smaller ones down to the least share.
                    meets = fresh & (sizes >= band.low) & (sizes * like.part <= band.high * like.whole)
                    if meets.any():
                        k, text, seen_at_most = index_entries(hashes, ranges, np.flatnonzero(meets), band, frequency)
                        keys.append(k)
                        ids.append(own[text])
                        crowded.append(seen_at_most >= crowd)
                if sum(map(len, keys)) >= ENTRIES_AT_ONCE:
                    yield from _by_group(np.concatenate(keys), np.concatenate(ids), np.concatenate(crowded), n_groups)
                    keys, ids, crowded = [], [], []
            if keys:
                yield from _by_group(np.concatenate(keys), np.concatenate(ids), np.concatenate(crowded), n_groups)
    return run


def _meetings(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents that meet under an entry, as rows (meeting, a).

    A meeting is named by its members, so that many entries with the same ones are one meeting.
    Members of a crowded entry are in several groups and pass one by one; its key is the name.
    """
    kept = []
    for batch in batches:
        crowded, keys, ids = (batch.column(batch.schema.get_field_index(c)) for c in ("crowded", "keys", "doc_ids"))
        for of_crowd, k, i in zip(crowded.to_pylist(), keys, ids):
            k, i = _from_planes(k, KEY_BYTES), _from_planes(i)
            if of_crowd:
                yield pa.RecordBatch.from_arrays([pa.array(mixed(k.view(np.uint64)).view(np.int64)), pa.array(i)], names=["meeting", "a"])
            else:
                kept.append((k, i))
    if not kept:
        return
    keys, ids = (np.concatenate(part) for part in zip(*kept))
    order = np.argsort(keys, kind="stable")
    keys, ids = keys[order], ids[order]
    bounds = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
    met = {}
    for i in np.flatnonzero(np.diff(bounds) > 1):
        members = np.unique(ids[bounds[i]:bounds[i + 1]])
        if len(members) > 1:
            met[int.from_bytes(hashlib.blake2b(members.tobytes(), digest_size=8).digest(), "little", signed=True)] = members
    if met:
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.array(list(met), np.int64), [len(m) for m in met.values()])),
                                          pa.array(np.concatenate(list(met.values())))], names=["meeting", "a"])


def _packed(batches):
    codec = pa.Codec("zstd", 3)
    for batch in batches:
        texts = [t.as_buffer() if t.is_valid else pa.py_buffer(b"") for t in batch.column(1).cast(pa.large_binary())]
        yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
                                          pa.array([codec.compress(t, asbytes=True) for t in texts], pa.binary())], names=["doc_id", "size", "packed"])


def _may_reach(like: Similarity, size_a: np.ndarray, size_b: np.ndarray, differ: np.ndarray) -> np.ndarray:
    """Whether sets of these sizes can be similar if at least ``differ`` shingles are in one of them only."""
    common = np.minimum((size_a + size_b - differ) // 2, np.minimum(size_a, size_b))
    return common * like.whole >= (size_a + size_b - common) * like.part


def _possible(like: Similarity):
    """Keep the pairs (a, b) that their sizes and parity bits leave possible."""
    def run(batches):
        for batch in batches:
            size_a, size_b = (batch.column(i).to_numpy() for i in (2, 3))
            bits_a, bits_b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint64).reshape(-1, PARITY_BITS // 64) for i in (4, 5))
            differ = np.bitwise_count(bits_a ^ bits_b).sum(1, dtype=np.int64)
            yield batch.select(["a", "b"]).filter(pa.array(_may_reach(like, size_a, size_b, differ)))
    return run


def split_meetings(state: DataFrame, most: int) -> DataFrame:
    """Meetings that hold several components, those of more than ``most`` members in parts.

    The members outside the largest component are dealt to the rows of a grid, and all members to
    its columns.  Each cell becomes a meeting, so every two members of different components still
    meet, and a cell holds half of ``most`` on average, whatever the size of the whole.
    """
    sizes = state.groupBy("meeting", "component").agg(F.count("*").alias("n"))
    sizes = sizes.groupBy("meeting").agg(F.sum("n").alias("members"), F.max(F.struct("n", "component")).alias("largest")).where("members > largest.n")

    def parts(members: str):
        return F.expr(f"IF(members > {most}, CEIL(4 * ({members}) / {most}), 1L)")

    grid = sizes.select("meeting", F.col("largest.component").alias("joined"), parts("members").alias("columns"), parts("members - largest.n").alias("rows"))
    down = F.expr("TRANSFORM(SEQUENCE(0L, rows - 1), r -> r * columns + PMOD(XXHASH64(a), columns))")
    across = F.expr("TRANSFORM(SEQUENCE(0L, columns - 1), c -> PMOD(XXHASH64(a, 'row'), rows) * columns + c)")
    cells = F.when(F.col("component") == F.col("joined"), down).otherwise(F.array_union(down, across))
    return (state.join(grid, "meeting").select("meeting", "a", "tried", "component", F.explode(cells).alias("cell"))
            .select(F.xxhash64("meeting", "cell").alias("meeting"), "a", "tried", "component"))


def _next_partners(like: Similarity, most: int):
    """For each member of many meetings, the next partners to compare it with, ``most`` at a time.

    Partners have smaller ids and other components, and were not tried before.  Sizes and parity
    bits must leave the pair possible: each bit that differs stands for a shingle, at least,
    that only one of the two sets has.  A member with fewer partners has no others: its own id
    then stands as the last one tried.  ``unfinished`` marks meetings that have more to compare,
    and meetings without any partners are left out.
    """
    def run(members: pa.Table) -> pa.Table:
        members = members.sort_by([("meeting", "ascending"), ("a", "ascending")])
        meeting, a, component, tried, size = (members[c].to_numpy() for c in ("meeting", "a", "component", "tried", "n_shingles"))
        bits = np.frombuffer(b"".join(members["parity"].to_pylist()), np.uint64).reshape(len(a), -1)

        def partners(rows: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            found = [np.zeros((2, 0), np.int64)]
            for at in range(0, len(others), PARITY_COLUMNS):
                near = others[at:at + PARITY_COLUMNS]
                open_ = (component[rows, None] != component[near]) & (a[near] < a[rows, None]) & (a[near] > tried[rows, None])
                x, y = np.nonzero(open_ & _may_reach(like, size[rows, None], size[near], 0))
                x, y = rows[x], near[y]
                ok = _may_reach(like, size[x], size[y], np.bitwise_count(bits[x] ^ bits[y]).sum(1, dtype=np.int64))
                found.append(np.stack([x[ok], y[ok]]))
            x, y = np.concatenate(found, axis=1)
            order = np.argsort(x, kind="stable")
            x, y = x[order], y[order]
            first = np.arange(len(x)) - np.searchsorted(x, x) < most
            return x[first], y[first]

        found = [np.zeros((2, 0), np.int64)]
        bounds = np.concatenate([[0], np.flatnonzero(meeting[1:] != meeting[:-1]) + 1, [len(a)]])
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            # Members of the largest component need no comparison with each other.
            names, number, times = np.unique(component[low:high], return_inverse=True, return_counts=True)
            joined = number == times.argmax()
            others = low + np.flatnonzero(~joined)
            for rows, columns in ((others, np.arange(low, high)), (low + np.flatnonzero(joined), others)):
                rows = rows[tried[rows] < a[rows]]
                found += [partners(rows[at:at + PARITY_ROWS], columns) for at in range(0, len(rows), PARITY_ROWS)]
        x, y = np.concatenate(found, axis=1)
        order = np.argsort(x, kind="stable")
        x, y = x[order], y[order]
        times = np.bincount(x, minlength=len(a))
        ends = np.cumsum(times)
        full = times == most
        last = a.copy()
        last[full] = a[y[ends[full] - 1]]
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(a[y]))
        out = pa.table({"meeting": members["meeting"], "a": members["a"], "tried": last, "partners": lists, "unfinished": np.isin(meeting, meeting[full])})
        return out.filter(pa.array(np.isin(meeting, meeting[x])))
    return run


def _compare(like: Similarity):
    """Keep the pairs (a, b) whose texts' sets reach the similarity."""
    def run(batches):
        codec = pa.Codec("zstd", 3)
        for batch in batches:
            a, b, *texts = (batch.column(i) for i in range(6))
            place, found = {}, []
            for ids, size, packed in ((a, texts[0], texts[1]), (b, texts[2], texts[3])):
                for doc_id, n, value in zip(ids.to_pylist(), size.to_pylist(), packed):
                    if doc_id not in place:
                        place[doc_id] = len(found)
                        found.append(codec.decompress(value.as_buffer(), n, asbytes=True) if n else b"")
            sets = []
            for _, data, offsets in blocks(pa.array(found, pa.binary()).cast(pa.string())):
                hashes, ranges = shingle_sets(data, offsets, like.words)
                sets += [hashes[x:y] for x, y in zip(ranges[:-1], ranges[1:])]
            linked = []
            for x, y in zip(a.to_pylist(), b.to_pylist()):
                x, y = sets[place[x]], sets[place[y]]
                small, large = sorted((len(x), len(y)))
                common = 0
                if small and small * like.whole >= large * like.part:
                    common = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(small > 0 and common * like.whole >= (small + large - common) * like.part)
            yield pa.RecordBatch.from_arrays([a, b], names=["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return run


def group_near_duplicates(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest id reachable by links) of every row.

    Words are separated by ASCII white space, with A to Z in lower case.  Null and empty texts,
    and rows without an id, are linked with nothing; rows that share an id count as one
    document.  Steps hand over tables below the session's shared folder.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "near_duplicates")
    docs = docs.select("doc_id", "text")
    described = scratch.write(docs.mapInArrow(_describe(like), "doc_id long, n_shingles long, set_a long, set_b long, parity binary, part int, counts binary"))
    sets = described.where("part IS NULL").select("doc_id", "n_shingles", "set_a", "set_b", "parity")
    counters = (described.where("part IS NOT NULL").select("part", "counts").groupBy("part")
                .applyInArrow(_add_counters, "part int, counts binary").orderBy("part").collect())
    frequency = np.concatenate([np.frombuffer(row.counts, np.int32) for row in counters]) if counters else np.zeros(1 << SKETCH_BITS, np.int32)
    total, largest = sets.agg(F.sum("n_shingles"), F.max("n_shingles")).first()
    n_groups = min(1 << 20, max(int(spark.conf.get("spark.sql.shuffle.partitions")), (total or 0) // KEYS_PER_GROUP))

    crowd = int(np.median(frequency)) + CROWD // 2          # frequencies are halved
    met = scratch.write(docs.mapInArrow(_index(like, frequency, bands(largest or 0, like), n_groups, crowd), "group_no int, crowded boolean, keys binary, doc_ids binary")
                  .groupBy("group_no").applyInArrow(_meetings, "meeting long, a long").distinct())

    # Copies of one set are linked as they are; from here on the first of them stands for all.
    first = (sets.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("first")))
    copies = scratch.write(sets.join(first, ["set_a", "set_b", "n_shingles"]).where("doc_id > first").select("doc_id", "first").distinct())

    meetings = (met.join(copies.withColumnRenamed("doc_id", "a"), "a", "left").select("meeting", F.coalesce("first", "a").alias("a")).distinct())
    several = meetings.groupBy("meeting").agg(F.count("*").alias("n"), F.sum(F.xxhash64("a") % (1 << 40)).alias("sum"), F.min("a").alias("least"))
    # Without their copies, many meetings have the same members: one of each is enough.
    several = several.where("n > 1").groupBy("n", "sum", "least").agg(F.min("meeting").alias("meeting")).select("meeting")
    meetings = scratch.write(meetings.join(several, "meeting", "left_semi"))
    scratch.drop(met)
    facts = scratch.write(sets.select(F.col("doc_id").alias("a"), "n_shingles", "parity").dropDuplicates(["a"])
                          .join(meetings.select("a").distinct(), "a", "left_semi"))
    texts = scratch.write(docs.mapInArrow(_packed, "doc_id long, size long, packed binary")
                          .join(facts.select(F.col("a").alias("doc_id")), "doc_id", "left_semi"))

    def linked(pairs: DataFrame) -> DataFrame:
        for column in ("a", "b"):
            pairs = pairs.join(texts.select(F.col("doc_id").alias(column), F.col("size").alias(f"size_{column}"), F.col("packed").alias(f"packed_{column}")), column)
        return pairs.select("a", "b", "size_a", "packed_a", "size_b", "packed_b").mapInArrow(_compare(like), "a long, b long")

    # First every member is compared with the first one of each meeting.  That joins most groups
    # of near copies, however large, and no task has to hold one.
    least = meetings.groupBy("meeting").agg(F.min("a").alias("b"))
    pairs = meetings.join(least, "meeting").where("a > b").select("a", "b").distinct()
    for column in ("a", "b"):
        pairs = pairs.join(facts.select(F.col("a").alias(column), F.col("n_shingles").alias(f"n_{column}"), F.col("parity").alias(f"parity_{column}")), column)
    pairs = pairs.select("a", "b", "n_a", "n_b", "parity_a", "parity_b").mapInArrow(_possible(like), "a long, b long")
    links = scratch.write(linked(pairs))
    state = meetings.join(least, "meeting").select("meeting", "a", F.col("b").alias("tried"))
    # Each round compares the members that are still apart with more partners.
    tried = None
    for turn in count(1):
        state = state.join(components(links).withColumnRenamed("id", "a"), "a", "left").withColumn("component", F.coalesce("component", "a"))
        whole = scratch.write(state)
        if tried is not None:
            scratch.drop(tried)
        state = scratch.write(split_meetings(whole, MEMBERS_TOGETHER))
        scratch.drop(whole)
        n_groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), state.count() // MEMBERS_PER_GROUP)
        tried = scratch.write(state.join(facts, "a").groupBy(F.pmod(F.xxhash64("meeting"), F.lit(n_groups)))
                              .applyInArrow(_next_partners(like, 16 ** turn), "meeting long, a long, tried long, partners array<long>, unfinished boolean"))
        scratch.drop(state)
        pairs = tried.select("a", F.explode("partners").alias("b")).distinct()
        if pairs.isEmpty():
            break
        links, before = scratch.write(links.union(linked(pairs))), links
        scratch.drop(before)
        state = tried.where("unfinished").select("meeting", "a", "tried")
        if state.isEmpty():
            break

    component = components(links.union(copies.select(F.col("first").alias("a"), F.col("doc_id").alias("b"))))
    scratch.drop(links, copies, meetings, facts, texts, tried)
    return (sets.join(component.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def keep_first(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """The rows of ``docs``, without those that are linked, directly or not, to one with a smaller id."""
    later = group_near_duplicates(docs, like).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)
