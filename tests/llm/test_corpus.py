"""Every corpus operation against a plain version of its definition, on small rows with odd ones.

All texts, addresses and secrets below are made up for the tests.
"""

import hashlib
import os
import random
import re
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from shelfcast.llm import (benchmark_overlap, language_id, near_duplicates, nearest_neighbours, personal_data, piece_codec,
                           quality_classifier, repeated_spans, secret_scan, token_files)
from shelfcast.llm.samples import labelled_texts
from shelfcast.llm.word_cache import WordCache
from shelfcast.session import output_path

SCHEMA = "doc_id long, text string, lang string, found string"      # "found" clashes with nothing by design
RANDOM = random.Random(4)
WORDS = ["".join(RANDOM.choices("abcdefghij", k=5)) for _ in range(400)]


def prose(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def table(spark, texts):
    rows = [(i, text, "en", "x") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " ", "a", "é\n ß", "  two  gaps ", "x" * 5000]


@pytest.mark.parametrize("together, crowd", [(near_duplicates.MEMBERS_TOGETHER, near_duplicates.CROWD), (4, 4)])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, together, crowd):
    monkeypatch.setattr(near_duplicates, "CROWD", crowd)
    monkeypatch.setattr(near_duplicates, "MEMBERS_TOGETHER", together)
    base = prose(200, 1).split()
    near = [" ".join(base[:i] + ["zz"] + base[i + 1:]) for i in range(0, 200, 9)]
    texts = ODD + [prose(200, 1)] * 3 + near + [prose(n, n) for n in range(1, 60)] + [prose(8, 5), prose(8, 5) + " more"] + ["one two three"] * 2
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.group_near_duplicates(table(spark, texts)).collect()}
    assert found == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_split_meetings_lose_no_pair(spark):
    # Meeting 1 has 300 members, 40 of them outside its largest component; 2 is small, 3 is one component.
    rows = [(1, a, 0, a % 20 if a < 40 else 7) for a in range(300)] + [(2, a, 0, a) for a in range(5)] + [(3, a, 0, 0) for a in range(50)]
    state = spark.createDataFrame(rows, "meeting long, a long, tried long, component long")
    cells = {}
    for row in near_duplicates.split_meetings(state, 64).collect():
        cells.setdefault(row.meeting, []).append((row.a, row.component))
    assert max(map(len, cells.values())) <= 64
    met = {(a, b) for members in cells.values() for a, x in members for b, y in members if a < b and x != y}
    apart = {(a, b) for m, a, _, x in rows for n, b, _, y in rows if m == n and a < b and x != y}
    assert met == apart


def test_large_group_of_copies_with_one_far_member(spark):
    # Made-up texts: a base of 40 words, forty versions with one other last word, and one text
    # that shares its first 30 words only, so it meets them all and is linked with none.
    base = [f"w{i}" for i in range(40)]
    texts = [" ".join(base[:-1] + [f"end{i}"]) for i in range(40)]
    texts.insert(3, " ".join(base[:30] + [f"other{i}" for i in range(10)]))
    found = {r.doc_id: r.component_id for r in near_duplicates.group_near_duplicates(table(spark, texts)).collect()}
    first, far = min(found), sorted(found)[3]
    assert found == {i: far if i == far else first for i in found}


def test_no_documents(spark):
    empty = table(spark, [])
    assert near_duplicates.group_near_duplicates(empty).count() == 0
    assert repeated_spans.cut_repeated(empty).count() == 0
    assert benchmark_overlap.overlap(empty, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert personal_data.find_personal_data(empty).count() == 0


def test_repeated_text_is_cut(spark):
    passage = prose(20, 9)
    texts = ODD + [prose(50, 2), "A " + passage + " b", prose(30, 3) + passage + "é" + prose(9, 4), prose(50, 2), passage[:50], passage[:49]]
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        windows = [data[a:a + 50] for a in range(len(data) - 49)]
        cut = bytearray(len(data))
        for a, w in enumerate(windows):
            if w in seen:
                cut[a:a + 50] = b"\1" * 50
        seen.update(windows)
        kept = bytes(c for c, gone in zip(data, cut) if not gone)
        want[i] = (len(data), sum(cut), len([run for run in bytes(cut).split(b"\0") if run]), hashlib.sha256(kept).hexdigest())
    got = {r.doc_id: tuple(r[1:]) for r in repeated_spans.cut_repeated(table(spark, texts)).collect()}
    assert got == want


def test_benchmark_passages(spark):
    item, short = prose(15, 20), "only four words here"
    items = spark.createDataFrame([(1, item), (2, short), (3, None), (4, "")], "item_id long, text string")
    inside = item.split()
    texts = ODD + [prose(30, 21) + " " + " ".join(inside[2:13]).upper() + ", " + prose(5, 22), " ".join(inside[:9]), f"so, {short}! {short}"]
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in benchmark_overlap.overlap(table(spark, texts), items).collect()}
    n = len(ODD)
    assert got[n] == (46, 11, ["1"]) and got[n + 1] == (9, 0, []) and got[n + 2] == (9, 8, ["2"])
    assert got[0] == (0, 0, []) and got[1] == (0, 0, [])
    kept = benchmark_overlap.remove_contaminated(table(spark, texts), items)
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {n, n + 2}


def test_personal_data(spark):
    texts = ODD + ["Write to a.b@mail.example.org_x@y.zz or 10.0.0.256 or 10.0.0.255.7", "card 4111 1111-1111 1111 and 4111 1111 1111 1112, +1 (555) 010-9999."]
    found = personal_data.find_personal_data(table(spark, texts))
    got = {(r.doc_id - len(ODD), r.kind, texts[r.doc_id][r.start:r.end]) for r in found.collect()}
    assert got == {(0, "email", "a.b@mail.example.org"), (0, "email", "_x@y.zz"), (0, "ip", "10.0.0.255"),
                   (1, "card", "4111 1111-1111 1111"), (1, "phone", "+1 (555) 010-9999")}
    clean = {r.doc_id: r.text for r in personal_data.sanitised(table(spark, texts), found).collect()}
    assert clean[len(ODD)] == "Write to [EMAIL][EMAIL] or 10.0.0.256 or [IP].7" and clean[0] is None


def test_terms_that_disclose_an_address(spark):
    texts = [f"{prose(30, i)} zebulon kim@a.example {prose(30, -i)}" for i in range(1, 5)] + [prose(60, i) for i in range(50, 90)]
    found = personal_data.find_personal_data(table(spark, texts)).where("kind = 'term'").collect()
    assert {texts[r.doc_id][r.start:r.end] for r in found} == {"zebulon"}


def test_disclosing_terms_are_found_wherever_they_occur(spark):
    # Made-up letters: the name opens them, the address ends them; one text has the name alone, twice.
    texts = [f"Zebulon {prose(60, i)} kim@a.example" for i in range(1, 10)] + [f"{prose(30, 20)} (zebulon) {prose(9, 21)} ZEBULON's zebulons"]
    texts += [prose(60, i) for i in range(50, 90)]
    found = personal_data.find_personal_data(table(spark, texts)).where("kind = 'term'").collect()
    got = sorted((r.doc_id, texts[r.doc_id][r.start:r.end]) for r in found)
    assert got == [(i, "Zebulon") for i in range(9)] + [(9, "ZEBULON"), (9, "zebulon")]


def test_secrets(spark):
    texts = ODD + ['é Password: "hunter22x" and AKIA' + "Q" * 16, "key " + "0f" * 12, "api_key=abc"]
    model = secret_scan.train([])
    rows = {r.doc_id: r.secrets for r in secret_scan.find_secrets(table(spark, texts), model).collect()}
    got = [(i - len(ODD), s.kind, texts[i][s.start:s.end]) for i in sorted(rows) for s in rows[i]]
    assert got == [(0, "assign", 'Password: "hunter22x'), (0, "access", "AKIA" + "Q" * 16), (1, "hex", "0f" * 12)]
    redacted = {r.doc_id: r.text for r in secret_scan.redact_secrets(table(spark, texts), model).collect()}
    assert redacted[len(ODD)] == 'é [SECRET]" and [SECRET]' and redacted[0] is None


def test_tagged_token_that_reaches_beyond_a_pattern_is_redacted_whole(spark):
    model = secret_scan.train([])
    model.text[:] = np.eye(3)[secret_scan.BEGIN] * 50       # tags every token
    texts = ["password: Tr0ub4dor&3!x", "password: Tr0ub4dor"]      # made up for the test
    rows = secret_scan.find_secrets(table(spark, texts), model).orderBy("doc_id").collect()
    assert [[(s.kind, s.start, s.end) for s in r.secrets] for r in rows] == [[("assign", 0, 19), ("crf", 10, 23)], [("assign", 0, 19)]]
    assert [r.text for r in secret_scan.redact_secrets(table(spark, texts), model).orderBy("doc_id").collect()] == ["[SECRET]"] * 2


@pytest.mark.parametrize("n", [40, 5])      # words on either side: several windows, or less than one
def test_field_learns_secrets(n):
    def text(i):
        return f"{prose(n, i)} value {random.Random(i).getrandbits(128):032x} {prose(n, -i)}"

    model = secret_scan.train([text(i) for i in range(1, 120)])
    import pyarrow as pa
    hits = 0
    for i in range(200, 240):
        text_i = text(i)
        ((_, data, offsets),) = list(secret_scan.blocks(pa.array([text_i])))
        hits += [len(text_i[a:b]) for _, a, b in secret_scan.tagged_spans(model, data, offsets)] == [32]
    assert hits >= 36


@pytest.mark.parametrize("dims", [[4], [4, 3]])
def test_nearest_neighbours(spark, dims):
    rng = np.random.default_rng(1)
    vectors = [(i, rng.normal(size=dims[i % len(dims)]).tolist()) for i in range(120)]
    vectors += [(200, vectors[3][1]), (201, None), (202, [0.0] * 4), (203, [float("nan")] * 4), (204, [None, 1.0, 1.0, 1.0])]
    usable = nearest_neighbours.usable(spark.createDataFrame(vectors, "v long, e array<double>"), "v", "e")
    got = {}
    for r in nearest_neighbours.nearest(usable.where("id % 20 = 0"), usable, 7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.id)
    good = dict(vectors[:121])
    for q in [i for i in good if i % 20 == 0]:
        near = [(-sum(a * b for a, b in zip(good[q], v)), i) for i, v in good.items() if i != q and len(v) == len(good[q])]
        assert got[q] == [i for _, i in sorted(near)[:7]]


def test_classifiers_on_held_out_texts(spark):
    english, other = [prose(30, i) for i in range(80)], ["".join(chr(ord(c) + 10) if c != " " else c for c in prose(30, i)) for i in range(80)]
    model = language_id.train([(t, "aa") for t in english[:60]] + [(t, "bb") for t in other[:60]])
    rows = language_id.identify(table(spark, ODD[:3] + ["123"] + english[60:] + other[60:]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == ["und"] * 4 + ["aa"] * 20 + ["bb"] * 20
    noisy = [t.replace(" ", "*** ") for t in english]
    quality = quality_classifier.train([(t, 1) for t in english[:60]] + [(t, 0) for t in noisy[:60]])
    rows = quality_classifier.score_quality(table(spark, ODD + english[60:] + noisy[60:]), quality).orderBy("doc_id").collect()
    assert all(0 <= r.quality_score <= 1 for r in rows)
    assert np.mean([r.quality_label for r in rows[7:27]]) > 0.9 > 0.1 > np.mean([r.quality_label for r in rows[27:]])


def test_language_training_holds_no_full_row_of_hashes_for_every_text():
    texts = [(f"{word} {i} {word}", word) for i in range(1000) for word in ("left", "right")]
    tracemalloc.start()
    model = language_id.train(texts, epochs=1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert model.languages == ["left", "right"]
    assert peak < len(texts) * language_id.BUCKETS * 4 / 2


def test_token_files_hold_the_tokenizer_s_ids(spark):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ODD + ["it's\n\n  so.\nYes 12 ", "a   b", "end  ", "don't <|endoftext|> stop"]
    path = output_path(spark, "test_tokens")
    token_files.write_token_files(table(spark, texts), path, file)
    tokenizer, start = Tokenizer.from_file(file), 0
    stored = {r.doc_id: r.ids for r in spark.read.parquet(path).collect()}
    places = {r.doc_id: (r.start, r.n_tokens) for r in token_files.token_positions(spark, path).collect()}
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert stored[i] == ids and places[i] == (start, len(ids))
        start += len(ids)


def test_pieces_round_trip_and_match_the_original_library(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ODD + ["日本語 🎉", "a   b ", "<s> it </s>", prose(50, 1)]
    assert all(piece_codec.matches_model(file, [t or "" for t in texts]))
    rows = piece_codec.encode_pieces(table(spark, texts), file).orderBy("doc_id").collect()
    assert [r.decoded for r in rows] == [t or "" for t in texts]


def test_samples_are_bounded_and_keep_small_labels_whole(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(3000)] + [(None, "x"), (5000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, "many" if i % 300 else "few") for i in range(3000)] * 2 + [(1, None), (None, "few"), (5000, "few")],
                                   "doc_id long, label string")
    found = labelled_texts(docs, labels, 50)
    assert sum(label == "many" for _, label in found) == 50
    assert {text for text, label in found if label == "few"} == {f"text {i}" for i in range(0, 3000, 300)}
    assert labelled_texts(docs, labels.limit(0), 50) == []


def test_passage_that_most_documents_share(spark):
    passage = "every one of these documents quotes this sentence, which is longer than fifty bytes"
    texts = [f"{i} opens. {passage} {i} ends." if i % 3 else f"{i} has words of its own" for i in range(400)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)      # the passage meets in and across batches
    try:
        got = {r.doc_id: r.n_removed for r in repeated_spans.cut_repeated(table(spark, texts)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert all(got[i] >= len(passage) if i % 3 and i > 1 else got[i] == 0 for i in range(400))


def test_pieces_are_encoded_in_small_parts(spark, monkeypatch):
    """A task that holds 8 MB of texts never works on more than about 1 MB of them at once."""
    docs = spark.createDataFrame([], "doc_id long, text string")
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, run, schema: run)
    sizes = []

    def encode(texts):
        sizes.append(pc.sum(pc.binary_length(texts)).as_py())
        return np.zeros(0, "<u4"), np.zeros(len(texts) + 1, np.int64)

    stand_in = SimpleNamespace(encode=encode, decode=lambda ids: "", cache=SimpleNamespace(forget=lambda: None))
    monkeypatch.setattr(piece_codec, "codec", lambda path: stand_in)
    batch = pa.record_batch({"doc_id": pa.array(range(800), pa.int64()), "text": ["word " * 2000] * 800})
    parts = list(piece_codec.encode_pieces(docs, "any")([batch]))
    assert sum(part.num_rows for part in parts) == 800 and sum(sizes) == 8_000_000
    assert max(sizes) <= 1.1 * 2 ** 20


def test_word_cache_joins_the_ids_of_words_in_parts_of_a_column():
    cache = WordCache(lambda words: [np.array([ord(c) for c in word], "<u4").tobytes() for word in words])
    texts = pa.array([["x"], ["ab", "", "c"], [], ["c", "ab"]], pa.list_(pa.string()))
    for part, want in ((texts, ["x", "abc", "", "cab"]), (texts.slice(1), ["abc", "", "cab"]), (texts.slice(2, 1), [""]), (texts.slice(4), [])):
        ids, bounds = cache.encode(part)
        assert ["".join(map(chr, ids[a:b])) for a, b in zip(bounds[:-1], bounds[1:])] == want
