"""Text operators against plain versions of their rules, on small invented texts."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pytest

from dwcforge.llm import (
    bpe,
    decontamination,
    personal_data,
    secrets,
    sharding,
    simhash,
    token_counts,
    token_files,
    toxicity,
    words,
)

ODD = [
    None, "", " \n\t", "one", "One two THREE four five", "é ü 日本語 🎉 x", "a" * 70_000, "ab " * 20_000,
    "don't  stop... it's 12,345.6 o'clock\r\n\r\n", "\x00\x01 nul", "one two three four five", "one two three four five",
]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "en" if i % 3 else None) for i, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, (None, "no id", None)], "doc_id long, text string, score string")


def empty(df):
    return df.filter("false")


def test_benchmark_overlap_equals_a_plain_search(spark):
    shared = "the quick brown fox jumps over the lazy dog near a river bank today"
    items = [(1, shared), (2, "short item here"), (3, None), (4, "..."), (None, "unnamed passage of words"), (1, "second text of one")]
    docs = [
        (0, f"Before, {shared.upper()}! after"), (1, "a SHORT item, here"), (2, "short item"), (3, None), (4, ""),
        (5, " ".join(shared.split()[:10])), (6, " ".join(shared.split()[:9])), (7, "unnamed passage of words"),
        (8, "x " * 3000 + shared), (9, "second text of one and short item here short item here"),
    ]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for name, text in items:
        own = word.findall((text or "").lower())
        size = min(10, len(own))
        for i in range(len(own) - size + 1 if size else 0):
            windows.setdefault(tuple(own[i : i + size]), set()).update([] if name is None else [str(name)])
    expected = {}
    for doc, text in docs:
        own, hit, names = word.findall((text or "").lower()), set(), set()
        for window, owners in windows.items():
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    names |= owners
        expected[doc] = (len(own), len(hit), sorted(names))
    docs_df = spark.createDataFrame([(*d, "kept") for d in docs], "doc_id long, text string, n_hit string")
    items_df = spark.createDataFrame(items, "item_id int, text string")
    for limit in (decontamination.BLOCK_WINDOWS, 2):  # one block of windows, and several
        found = decontamination.benchmark_overlap(docs_df, items_df, block_windows=limit).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == expected
    assert docs[0][1].encode()[found[0].spans[0].start : found[0].spans[0].end].decode() == shared.upper()
    clean = decontamination.remove_overlap(docs_df, items_df)
    assert clean.columns == docs_df.columns
    assert {r.doc_id for r in clean.collect()} == {d for d, e in expected.items() if not e[1]}
    assert decontamination.remove_overlap(docs_df, empty(items_df)).count() == len(docs)


def test_simhash_groups_equal_a_plain_comparison(spark, odd):
    base = " ".join(f"word{i}" for i in range(400))
    texts = [*ODD, base, base + " more", base.replace("word7 ", "other "), base.upper(), " ".join(f"w{i}" for i in range(50))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in simhash.near_duplicates(df).collect()}
    import xxhash

    prints = []
    for text in texts:
        own = (text or "").encode().lower().split()
        shingles = [b" ".join(own[i : i + 4]) for i in range(len(own) - 3)] or ([b" ".join(own)] if own else [])
        hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    assert [found[i].fingerprint & (1 << 64) - 1 for i in range(len(texts))] == prints
    assert [found[i].component_id for i in range(len(texts))] == group
    kept = {r.doc_id for r in simhash.without_near_duplicates(df).collect()}
    assert kept == set(group)
    assert simhash.without_near_duplicates(odd).filter("doc_id is null").count() == 1
    assert simhash.near_duplicates(empty(odd)).count() == 0


def test_close_pairs_finds_every_pair_in_dense_and_sparse_shards():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 20, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (30, 20)).astype(np.uint64)
    value = np.unique(np.concatenate([base, *(base ^ f for f in flips)]))
    rng.shuffle(value)
    shard = np.sort(rng.integers(0, 3, len(value)))
    a, b = simhash.close_pairs(shard, value, 4)
    near = (np.bitwise_count(value[:, None] ^ value) <= 4) & (shard[:, None] == shard)
    assert set(zip(a.tolist(), b.tolist())) == {(i, j) for i, j in zip(*np.nonzero(near)) if j < i}


@pytest.mark.parametrize("count", [0, 10**5, 10**9])
def test_block_masks_leave_one_mask_untouched_by_any_four_bits(count):
    masks = [m & (1 << 64) - 1 for m in simhash.block_masks(count, 4)]
    rng = np.random.default_rng(2)
    for _ in range(300):
        flips = sum(1 << int(b) for b in rng.choice(64, 4, replace=False))
        assert any(not m & flips for m in masks)


def test_byte_pair_encoding_equals_tiktoken_and_decodes(spark, odd):
    import tiktoken

    ranks = bpe.read_ranks(bpe.default_ranks())
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = bpe.encode_text(odd)
    rows = bpe.decode_ids(encoded).collect()
    assert len(rows) == len(ODD) + 1
    for row in rows:
        assert row.token_ids == plain.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")
    digest = {r.doc_id: r for r in bpe.round_trip(odd).collect()}
    assert digest[4].decoded_sha256 == hashlib.sha256(ODD[4].encode()).hexdigest()
    rng = np.random.default_rng(3)
    noise = ["".join(rng.choice(list("aeinst o"), 400)) for _ in range(50)]
    assert [x.tolist() for x in bpe.BytePairEncoder(ranks).encode(noise)] == [plain.encode_ordinary(t) for t in noise]


def test_token_files_hold_the_library_s_ids_in_order(spark, odd):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(words.default_tokenizer())
    found = sorted(token_files.tokens_on_disk(odd).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, *range(len(ODD))]
    at = 0
    for row, text in zip(found, ["no id", *ODD]):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    assert token_files.tokens_on_disk(empty(odd)).count() == 0


@pytest.mark.parametrize(("size", "step"), [(1, 0), (1, 9), (500, 3), (500, 10**6)])
def test_elias_fano_gives_back_its_values(size, step):
    values = np.cumsum(np.random.default_rng(size + step).integers(0, step + 1, size))
    packed = token_files.EliasFano.pack(values)
    copy = token_files.EliasFano(size, packed.low_bits, packed.lows.tobytes(), packed.highs.tobytes())
    some = np.arange(size)[::-3]
    assert copy.select(some).tolist() == values[some].tolist()


def test_separator_scan_stitches_blocks(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_counts, "BLOCK_BYTES", 14)  # seven ids, so documents cross blocks
    files = {
        "a": [5, 6, 9, 9, *range(10, 40), 9, 7, 9], "b": [1, 2, 3], "c": [9], "d": [], "e": [*[4] * 13, 9], "f": [*[4] * 20, 9, 4],
    }
    for name, ids in files.items():
        np.array(ids, dtype="<u2").tofile(os.path.join(scratch, name))
    found = {}
    for row in token_counts.separator_scan(spark, scratch, 9).orderBy("position").collect():
        found.setdefault(row.path[-1], []).append(row.n_tokens)
    assert found == {"a": [2, 0, 30, 1], "b": [3], "c": [0], "e": [13], "f": [20, 1]}


def test_shards_hold_every_row_once_and_evenly(spark, odd, scratch):
    path = os.path.join(scratch, "docs")
    odd.union(odd).withColumnRenamed("score", "slot").write.parquet(path)
    docs = spark.read.parquet(path)
    for shards in (1, 7, 40):
        rows = sharding.shards_on_disk(docs, shards, bucket_bytes=50_000).collect()
        slots = {}
        for row in rows:
            slots.setdefault(row.shard, []).append(row.slot)
        assert sorted(str(r.text) for r in rows) == sorted(str(r.text) for r in docs.collect())
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        sizes = [len(slots.get(i, [])) for i in range(shards)]
        assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert sharding.shards_on_disk(empty(docs), 3).count() == 0


def test_shards_stay_the_same_when_the_input_is_split_differently_later(spark, odd, scratch, monkeypatch):
    path = os.path.join(scratch, "docs")
    odd.filter("doc_id is not null").write.parquet(path)
    setting, places = "spark.sql.files.maxPartitionBytes", []
    write = sharding.written
    for size in (None, "1000b", "40000b"):

        def written_then_split(*args, size=size, **options):
            done = write(*args, **options)
            if size:
                spark.conf.set(setting, size)
            return done

        monkeypatch.setattr(sharding, "written", written_then_split)
        try:
            rows = sharding.shards_on_disk(spark.read.parquet(path), 3, bucket_bytes=20_000).collect()
        finally:
            spark.conf.unset(setting)
        places.append({r.doc_id: (r.shard, r.slot) for r in rows})
        assert len(set(places[-1].values())) == len(ODD)
    assert places[0] == places[1] == places[2]


def test_secrets_are_live_unless_many_owners_share_them(spark):
    # Invented values; none was ever a credential.
    copied, own, mixed = "0123456789abcdef" * 2, "Zz9-made-up-value", "Ab3" * 10
    rows = [(i, f"owner{i}", f"token = '{copied}'") for i in range(4)]
    rows += [(10, "me", f"x API_KEY: {own} é AKIA{'A1' * 8}"), (11, None, None), (12, "me", f"see {mixed} here"), (13, "me", "token=abc")]
    docs = spark.createDataFrame(rows, "doc_id long, owner string, text string")
    found = {r.doc_id: [(secrets.KINDS[s.kind], s.start, s.end, s.live) for s in r.secrets] for r in secrets.find_secrets(docs, "doc_id", "owner").collect()}
    assert found[0] == [("assign", 0, 41, False), ("hex", 9, 41, False)]
    assert found[10] == [("assign", 2, 28, True), ("access", 31, 51, True)]
    assert (found[11], found[13]) == ([], [])
    assert found[12] == [("opaque", 4, 34, True)]
    shared = spark.createDataFrame([(i, f"o{i}", f"see {mixed} here") for i in range(3)], docs.schema)
    assert all(not r.secrets for r in secrets.find_secrets(shared, "doc_id", "owner").collect())
    assert secrets.find_secrets(empty(docs), "doc_id", "owner").count() == 0


def test_personal_data_spans_and_redaction(spark, odd):
    # Invented addresses and numbers.
    cases = {
        "mail a.b@c-d.org now": "mail <email> now", "a@b.c%x@d.e.f": "<email><email>", "1.2.3.4.5.6.7.8": "<ip>.<ip>",
        "300.1.1.1": "300.1.1.1", "é 4111 1111 1111 1111": "é <card>", "4111 1111 1111 1112": "4111 1111 1111 1112",
        "🎉 +46 70 123 45 67!": "🎉 <phone>!", "12  4111111111111111": "12  <card>", "1.2.3.4@x.y": "<ip>",
        "\x01a@b.co\x01": "\x01<email>\x01", "4111" * 6: "4111" * 6, "x@" * 3000: "x@" * 3000, "1 " * 30_000: "1 " * 30_000,
    }
    docs = spark.createDataFrame([(t, 1) for t in cases], "text string, candidates int")
    found = personal_data.redact(docs)
    assert found.columns == docs.columns
    assert [r.text for r in found.collect()] == list(cases.values())
    same = {r.doc_id: r.text for r in personal_data.redact(odd).collect()}
    assert [same[i] for i in range(len(ODD))] == ODD
    assert personal_data.redact(empty(odd)).count() == 0


def test_reliabilities_follow_the_votes():
    # Two labelers agree with each other; the third votes at random.
    counts = [(0, a, a, c, 0, 0, 40) for a in (-1, 1) for c in (-1, 1)] + [(0, 1, -1, c, 0, 0, 2) for c in (-1, 1)]
    weights = personal_data.learn(counts)
    assert weights["0 format 1"] > 1 > abs(weights["0 context 1"])
    assert personal_data.learn([]) == {}


def test_toxicity_is_learnt_from_labels_and_found_in_unseen_forms(spark, odd):
    # Invented words: "grumfle..." stands for an insult.
    rng = np.random.default_rng(5)
    usual = ["".join(rng.choice(list("aeioulmnrst"), rng.integers(3, 9))) for _ in range(400)]

    def text(extra):
        own = [*rng.choice(usual, 60), *extra]
        rng.shuffle(own)
        return " ".join(own)

    rows = [(i, text([f"grumfle{'xyzwv'[i % 5]}"] if i % 2 else []), i % 2) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(df.drop("toxic"), df.filter("doc_id < 200"))
    new = spark.createDataFrame([(900, text(["GRUMFLEk!"]))], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(df.select("doc_id", "text").union(new), model).collect()}
    held_out = [(scores[i] >= toxicity.THRESHOLD) == bool(i % 2) for i in range(200, 300)]
    assert np.mean(held_out) > 0.95 and scores[900] >= toxicity.THRESHOLD
    kept = toxicity.without_toxic(odd, model)
    assert kept.columns == odd.columns and kept.count() == len(ODD) + 1
    untrained = toxicity.learn(empty(df), empty(df))
    assert toxicity.without_toxic(odd, untrained).count() == len(ODD) + 1


def test_toxicity_adds_up_windows_that_ordinary_text_has_too(spark):
    # Invented words: "grumfle..." is in a tenth of the ordinary texts, and several times in each toxic one.
    rng = np.random.default_rng(6)
    usual = ["".join(rng.choice(list("aeioulmnrst"), rng.integers(3, 9))) for _ in range(400)]

    def text(i):
        forms = rng.permutation(list("bcdghkpqvwxyz"))[: 6 if i % 10 == 0 else i % 10 == 1]
        return " ".join([*rng.choice(usual, 60), *(f"grumfle{x}" for x in forms)])

    rows = [(i, text(i), int(i % 10 == 0)) for i in range(1500)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(df.drop("toxic"), df.filter("doc_id < 1000"))
    found = toxicity.score_toxicity(df.filter("doc_id >= 1000"), model).filter(f"score >= {toxicity.THRESHOLD}")
    assert sorted(r.doc_id for r in found.collect()) == list(range(1000, 1500, 10))


@pytest.mark.parametrize("alike, least, most", [(0, 0.9, 1), (40, 0.25, 0.45)])
def test_rare_toxic_texts_are_scored_by_their_share_of_all_labels(spark, alike, least, most):
    # Invented words: 20 toxic texts, and ``alike`` of 2,980 ordinary ones, hold "grumfle...".
    rng = np.random.default_rng(7)
    usual = ["".join(rng.choice(list("aeioulmnrst"), rng.integers(3, 9))) for _ in range(400)]
    insults = [f"grumfle{x}" for x in "vwxyz"]
    rows = [(i, " ".join([*rng.choice(usual, 40), *(insults if i < 20 + alike else [])]), int(i < 20)) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(df.drop("toxic"), df, per_class=50)
    scores = [r.score for r in toxicity.score_toxicity(df.filter("toxic = 1"), model).collect()]
    assert least < np.mean(scores) <= most
