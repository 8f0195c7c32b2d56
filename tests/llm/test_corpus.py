"""Operators on documents and pages against brute force, round trips and the tokenizer libraries."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import unicodedata
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from groupaudit.llm import byte_bpe, exact_dedup, license_scan, packing, quality, queries, sharding, simhash, simple8b, token_store, tokenizing, url_filter, warc
from groupaudit.llm.components import connected_components

# Texts made up for the tests: nulls, blanks, repeats, other scripts and one very long word.
ODD = [None, "", " ", "a b", "a  b", "A\tb", "it's we'll 's  x\n\n y", "é ß Σίσυφος ΑΣ", "日本語 テスト 🎉", "x" * 5000, "<|endoftext|>", "a\x01b \x00"]

#: Characters that Python's Unicode tables do not know, each before a contraction.
NEWER = " ".join(f"{chr(c)}'s" for c in [*range(0xD800), *range(0xE000, 0x32000)] if unicodedata.category(chr(c)) == "Cn")


def documents(spark, texts, ids=None):
    """Documents with columns whose names an operator may want for itself."""
    rows = [(i, t, "k", 1, 2) for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, id int, fingerprint int").repartition(3)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# ---------------------------------------------------------------- exact copies


@pytest.mark.parametrize("key", [exact_dedup.text_key, lambda text: F.length(text).cast("long")], ids=["hash", "colliding"])
@pytest.mark.parametrize("crowded_rows", [1, 100])
def test_exact_copies(spark, key, crowded_rows):
    texts = ODD + ["a b", "c d", None] + ["e f", "g  h", "g h"] * 20
    rows = exact_dedup.exact_duplicates(documents(spark, texts), key=key, capacity=2, crowded_rows=crowded_rows).collect()
    groups = defaultdict(list)

    for i, text in enumerate(texts):
        groups[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(i)
    wanted = {i: (min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows} == wanted


def test_dropping_copies_keeps_one_row_of_each_text(spark):
    frame = documents(spark, ["a b", "a b", "a  b", "c", "c", None, "", "z", "z"], [1, 1, 2, 3, 3, 4, 5, None, None])
    left = exact_dedup.drop_exact_duplicates(frame)
    assert left.columns == frame.columns
    assert Counter((r.doc_id, (r.text or "")) for r in left.collect()) == Counter([(1, "a b"), (3, "c"), (4, ""), (None, "z")])
    assert exact_dedup.drop_exact_duplicates(frame.limit(0)).count() == 0


def test_owners_of_key_ranges_compare_the_texts(spark):
    """Texts are moved once, by bucket and key, and grouped where they arrive."""
    index = exact_dedup.build_index(documents(spark, [f"text {i % 700}" for i in range(1000)]), capacity=50)
    chains = index.texts.groupBy("bucket").agg(F.count("*").alias("held"), F.min("key").alias("first"), F.max("key").alias("last")).collect()
    assert sum(r.held for r in chains) == 700 and len(chains) > 14 and max(r.held for r in chains) <= 50
    ranges = sorted((r.first, r.last) for r in chains)
    assert all(last < first for (_, last), (first, _) in zip(ranges, ranges[1:]))
    slots = index.directory.count()
    assert slots == index.rows.select(F.shiftrightunsigned("key", 64 - exact_dedup.DIRECTORY_BITS)).distinct().count()


def test_full_buckets_split(spark):
    keys = spark.range(0, 4000).select(F.xxhash64("id").alias("key"))
    directory = exact_dedup.bucket_directory(keys, capacity=100, bits=12)
    slots = keys.withColumn("slot", F.shiftrightunsigned("key", 52)).join(directory, "slot")
    held = slots.groupBy("depth", "bucket").count().collect()
    assert slots.count() == 4000 and max(r["count"] for r in held) <= 100


# ---------------------------------------------------------------- near copies


def test_links_and_components_match_brute_force(spark):
    random.seed(5)
    values = {0}
    for base in [random.getrandbits(64) for _ in range(40)]:
        for _ in range(8):
            values.add(base ^ sum(1 << b for b in random.sample(range(64), random.randrange(4))))
    unsigned = np.array(sorted(values), dtype=np.uint64)
    signed = unsigned.view(np.int64).tolist()
    group = {v: {v} for v in signed}
    for i, j in zip(*np.nonzero(np.triu(np.bitwise_count(unsigned[:, None] ^ unsigned[None, :]) <= 2, 1))):
        if group[signed[i]] is not group[signed[j]]:
            group[signed[i]] |= group[signed[j]]
            for v in group[signed[j]]:
                group[v] = group[signed[i]]
    wanted = {v: min(g) for v, g in group.items() if len(g) > 1}
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for limit in (4096, 2):
        found = connected_components(simhash.fingerprint_links(frame, 2, limit)).collect()
        assert {r.node: r.component for r in found} == wanted


def test_long_chain_is_one_component(spark):
    order = random.Random(1).sample(range(300), 300)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(7, 7)], "a long, b long")
    assert {(r.node, r.component) for r in connected_components(links).collect()} == {(i, 0) for i in range(300)}


def test_near_copies_of_odd_rows(spark):
    texts = ["one two three four", "One  two three FOUR", None, " ", "other words here", "one two three four", "late words"]
    frame = documents(spark, texts, [5, 3, 8, 9, 3, None, None])
    found = Counter((r.doc_id, r.component_id) for r in simhash.near_duplicates(frame).collect())
    assert found == Counter({(5, 3): 1, (3, 3): 2, (8, 8): 1, (9, 8): 1, (None, 3): 1, (None, None): 1})
    left = simhash.drop_near_duplicates(frame)
    assert left.columns == frame.columns
    assert {(r.doc_id, r.text) for r in left.collect()} == {(3, "One  two three FOUR"), (3, "other words here"), (8, None), (None, "late words")}


# ---------------------------------------------------------------- quality


def test_repeats_match_brute_force():
    random.seed(3)
    for _ in range(60):
        texts = [[random.randrange(random.choice([1, 2, 6])) for _ in range(random.randrange(25))] for _ in range(4)]
        wanted = []
        for words in texts:
            n = len(words)
            for i in range(n):
                runs = [next((k for k in range(n) if max(i, j) + k >= n or words[i + k] != words[j + k]), n) for j in range(n) if j != i]
                wanted.append(max(runs, default=0))
        starts = np.cumsum([0] + [len(t) for t in texts])
        assert quality.repeats(np.array(sum(texts, []), dtype=np.int64), starts).tolist() == wanted


def test_memory_for_one_repeated_word_follows_its_text():
    text = b"a " * 1_500_000
    tracemalloc.start()
    measured = quality.measure([text], quality.QualityRules())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [int(m[0]) for m in measured[:6]] == [1_500_000, 1_500_000, 0, 0, 1_500_000, 1_499_999]
    assert peak < 40 * len(text)


def test_quality_measures(spark):
    clean = " ".join(f"word{i}" for i in range(60))
    passage = " ".join(f"again{i}" for i in range(80))
    long_repeat = " ".join([passage, *(f"other{i}" for i in range(600)), passage])
    texts = [None, "", clean, "# a\n\na\n# a\n a", " ".join(["same"] * 40), long_repeat]
    rows = {r.doc_id: r for r in quality.quality_report(documents(spark, texts)).collect()}
    assert [rows[i].kept for i in range(6)] == [False, False, True, False, False, False]
    assert (rows[3].n_words, rows[3].word_chars, rows[3].n_symbols, rows[3].n_dup_lines) == (6, 6, 2, 1)
    assert rows[4].n_repeat_words == 40 and rows[4].base_failed
    assert rows[5].longest_repeat == 80 and rows[5].n_repeat_words == 160 and not rows[5].base_failed
    assert [r.doc_id for r in quality.keep_good_documents(documents(spark, texts)).collect()] == [2]


# ---------------------------------------------------------------- tokens


@pytest.mark.parametrize("name, encoder", [("byte_bpe_50k.json", tokenizing.ByteLevelEncoder), ("word_bpe_49k.json", tokenizing.WordEncoder)])
def test_ids_equal_the_library(medium_tables, spark, name, encoder):
    library, own = Tokenizer.from_file(tokenizer(name)), encoder(tokenizer(name))
    library.encode_special_tokens = True
    texts = [NEWER] + [t for t in ODD if t] + [r.text for r in spark.read.parquet(f"{medium_tables}/documents.parquet").select("text").collect()]
    for text in texts:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_byte_level_pieces_and_merges_equal_tiktoken(spark):
    own = byte_bpe.ByteBpe(tokenizer("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=tokenizing.BYTE_LEVEL_PIECES, mergeable_ranks=own.ranks, special_tokens={})
    random.seed(2)
    texts = [NEWER] + [t or "" for t in ODD] + ["".join(random.choice("''srevltmd  \n\té1!a") for _ in range(random.randrange(40))) for _ in range(3000)]
    for text, ids in zip(texts, own.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text) and own.decode(ids) == text.encode()
    rows = {r.doc_id: r for r in byte_bpe.encode_documents(documents(spark, ODD)).collect()}
    assert all(rows[i].decoded_sha256 == hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(ODD))


def test_packed_numbers_round_trip():
    random.seed(4)
    for _ in range(500):
        widths = random.choice([[0, 1, 3], [15, 16, 20], [0, 8, 33, 60, 61, 64]])
        numbers = np.array([random.getrandbits(random.choice(widths)) for _ in range(random.randrange(200))], dtype=np.uint64)
        words, raw = simple8b.encode(numbers)
        assert (simple8b.decode(words, raw, len(numbers)) == numbers).all()


def test_token_files_hold_documents_in_order(spark, monkeypatch):
    frame = documents(spark, ODD + ["a b"], [7, 3, None, 1, 9, 2, 4, 5, 6, 8, 10, 11, 7])
    own = tokenizing.WordEncoder(tokenizer("word_bpe_49k.json"))
    end = np.array([2], dtype="<u4").tobytes()
    rows = sorted(token_store.read_tokens(token_store.write_tokens(frame), with_ids=True).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted([r.doc_id for r in rows], key=lambda i: (i is not None, i or 0))
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows])[:-1].tolist()
    assert all(zlib.crc32(r.ids) == r.ids_crc32 for r in rows)
    assert Counter(bytes(r.ids) for r in rows) == Counter(own.encode(t) + end for t in ODD + ["a b"])
    assert token_store.read_tokens(token_store.write_tokens(frame.limit(0))).count() == 0


# ---------------------------------------------------------------- packing and shards


def test_windows_hold_every_token_once(spark):
    random.seed(6)
    texts = ODD + [" ".join(random.choices(["alpha", "beta", "gamma"], k=random.randrange(1500))) for _ in range(60)]
    own = tokenizing.ByteLevelEncoder(tokenizer("byte_bpe_50k.json"))
    by_document, by_window = defaultdict(list), defaultdict(list)
    for r in packing.pack(documents(spark, texts), capacity=256).collect():
        by_document[r.doc_id].append(r)
        by_window[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        ids, at = own.encode(text) + b"\0\0\0\0", 0
        for r in sorted(by_document[i], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids) // 4
            assert r.ids_crc32 == zlib.crc32(ids[4 * at : 4 * (at + r.length)])
            at += r.length
        assert at == len(ids) // 4
    for pieces in by_window.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 256
    assert packing.pack(documents(spark, []), capacity=256).count() == 0


def test_differencing_balances_windows():
    lengths = [random.Random(7).randint(1, 64) for _ in range(400)]
    windows = packing.difference(lengths, 50)
    sums = [sum(lengths[i] for i in w) for w in windows]
    assert sorted(i for w in windows for i in w) == list(range(400)) and max(sums) - min(sums) <= 2


def test_shards_are_even_and_can_be_computed(spark):
    for size in (1, 2, 5, 1000):
        order = sharding.Permutation(size, seed=3)
        places = order.places(np.arange(size))
        assert sorted(places) == list(range(size)) and (order.numbers(places) == np.arange(size)).all()
    frame = documents(spark, ODD * 9, [i if i % 3 else None for i in range(9 * len(ODD))])
    rows = sharding.assign_shards(frame, 7).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} <= {len(rows) // 7, len(rows) // 7 + 1}
    assert Counter(map(tuple, rows)) == Counter(map(tuple, sharding.assign_shards(frame.repartition(5), 7).collect()))
    assert sharding.assign_shards(frame.limit(0), 7).count() == 0


# ---------------------------------------------------------------- pages


def test_archives_give_back_every_capture(spark):
    large = "é" * 600
    rows = [(1, "http://a/", large), (4, None, large), (None, "http://b/\r\nX: y", large), (5, "u", None), (6, "u", "WARC/1.1\r\n\r\nx"), (6, "u", "short"), (4, "v", large)]
    pages = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, digest int").repartition(2)
    found = warc.captures(warc.archive_records(warc.write_archives(pages))).collect()
    assert len(found) == len(rows) and all(r.request and r.metadata for r in found)
    got = Counter((r.metadata.fields.get("page-id"), r.response.type, r.metadata.fields.get("refers-to-page"), r.response.payload_bytes, r.response.payload_digest) for r in found)
    wanted = Counter()
    for page, _, html in rows:
        data = (html or "").encode()
        shared = html == large and page != 4
        wanted[str(page) if page else None, "revisit" if shared else "response", "4" if shared else None, len(data), hashlib.sha1(data).hexdigest()] += 1
    assert got == wanted
    assert {bytes(r.response.payload) for r in found if r.response.type == "response"} == {(r[2] or "").encode() for r in rows}


def test_digests_are_those_of_the_payloads_read(spark, tmp_path):
    # Records made up for the test: one without a digest, one whose payload does not fit its digest.
    head = {"WARC-Record-ID": "<urn:a>", "Content-Type": "application/http; msgtype=response"}
    block = b"HTTP/1.1 200 OK\r\n\r\nbody"
    path = f"{tmp_path}/a.warc.gz"
    with open(path, "wb") as out:
        out.write(warc.record("response", head, block) + warc.record("response", head | {"WARC-Payload-Digest": "sha1:" + "A" * 32}, block))
    found = warc.archive_records(spark.createDataFrame([(path,)], "path string")).collect()
    assert [r.payload_digest for r in found] == [hashlib.sha1(b"body").hexdigest()] * 2


def test_captures_come_together_whoever_names_whom(spark):
    # Records made up for the test: (id, names, type).
    links = [
        ("r1", None, "response"), ("q1", "r1", "request"), ("m1", "r1", "metadata"),
        ("r2", "q2", "response"), ("q2", None, "request"), ("m2", "q2", "metadata"),
        ("r3", "q3", "revisit"), ("q3", "r3", "request"),
        ("q4", "gone", "request"), ("m4", "gone", "metadata"),
        ("r5", None, "response"),
    ]
    rows = [{"record_id": i, "concurrent_to": to, "type": kind} for i, to, kind in links]
    records = spark.createDataFrame(rows, warc.RECORD_SCHEMA).repartition(4)
    found = warc.captures(records)
    wanted = {("r1", "q1", "m1"), ("r2", "q2", "m2"), ("r3", "q3", None), (None, "q4", "m4"), ("r5", None, None)}
    got = [tuple(record and record.record_id for record in row) for row in found.collect()]
    assert len(got) == len(wanted) and set(got) == wanted
    assert "Broadcast" not in found._jdf.queryExecution().optimizedPlan().toString() and "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert warc.captures(records.limit(0)).count() == 0


def test_revisits_name_the_response_they_refer_to(spark):
    pages = spark.createDataFrame([(i, f"http://a/{i}", "x" * 2000) for i in range(3)], "page_id long, url string, html string")
    files = warc.write_archives(pages)
    headers = []
    for row in files.collect():
        with warc.open_input(row.path) as source:
            headers += [h for h, _ in warc.read_records(source)]
    response = next(h for h in headers if h["warc-type"] == "response")
    revisits = [h for h in headers if h["warc-type"] == "revisit"]
    assert len(revisits) == 2 and {h["warc-refers-to"] for h in revisits} == {response["warc-record-id"]}
    assert {h["warc-refers-to-target-uri"] for h in revisits} == {"http://a/2"}


def test_url_rules_and_templates(spark):
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/")]
    urls = ["http://WWW.Example.com/en/1?x", "https://m.example.com/en/1#a", "http://example.com", "x", None, "http://notexample.org/en/", "http://a.com/de"]
    rows = [(i, u, None) for i, u in enumerate(urls)]
    rows += [(100 + i, f"http://shop.org/{part}/{i}", labelled) for i in range(60) for part, labelled in (("sale", True if i % 2 else None), ("news", False if i % 2 else None), ("blog", None))]
    found = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, bad boolean"), rules, blocked_column="bad").collect()
    assert len(found) == len(rows)
    by_id = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found if r.page_id < 100}
    assert by_id == {
        0: ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        1: ("m.example.com", "/en/1", "example.com/en/", "block"),
        2: ("example.com", "", None, "allow"),
        3: ("", "", None, "allow"),
        4: ("", "", None, "allow"),
        5: ("notexample.org", "/en/", None, "allow"),
        6: ("a.com", "/de", "com/", "allow"),
    }
    assert {(r.template, r.verdict) for r in found if r.page_id >= 100} == {("/sale/*", "block"), ("/news/*", "allow"), ("/blog/*", "allow")}
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string"), rules).count() == 0


def test_pages_without_a_rule_are_judged_by_the_content_of_their_template(spark, tmp_path):
    # Pages made up for the test: prose with scripts and comments, and pages of links, of symbols, of one phrase and of nothing.
    prose = " ".join(f"word{i}" for i in range(80))
    pages = {
        "town": f"<html><title>News</title><script>{'$&' * 90}</script><!-- {'buy ' * 400} --><p>{prose}</p><a href='/'>home</a></html>",
        "links": f"<html><p>Some pages</p>{''.join(f'<a href=/{i}>page {i}</a> ' for i in range(60))}</html>",
        "symbols": f"<html><p>{prose.replace(' ', ' $$$ ')}</p></html>",
        "again": f"<html><p>{'cheap watches ' * 60}</p></html>",
        "short": "<html><style>p{}</style><p>Coming soon</p></html>",
        "none": None,
    }
    rows = [(100 * k + i, f"http://{name}.example.org/en/{i}", html) for k, (name, html) in enumerate(pages.items()) for i in range(20)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = queries.judged_urls(spark, str(tmp_path)).collect()
    verdicts = {"town": "allow", "links": "block", "symbols": "block", "again": "block", "short": "block", "none": "allow"}
    assert {(r.host, r.rule, r.verdict) for r in found} == {(f"{name}.example.org", None, verdict) for name, verdict in verdicts.items()}


def test_content_is_measured_in_linear_time(spark):
    import time

    # Made-up pages that open tags and comments and never close them.
    pages = ["<!--" * 100_000, "<script>" * 50_000, "<" * 400_000, "<a href=" * 50_000, "<a>" * 100_000, " " * 400_000]
    frame = spark.createDataFrame([(page,) for page in pages], "html string").coalesce(1).cache()
    frame.select(url_filter.poor_content("html")).limit(1).collect()
    start = time.monotonic()
    frame.select(url_filter.poor_content("html").alias("poor")).collect()
    assert time.monotonic() - start < 5


@pytest.mark.parametrize("label", [None, False])
def test_blocked_sections_of_a_large_host_keep_their_templates(spark, label):
    parts = ["es", "fr", *(f"s{k}" for k in range(18))]
    rows = [(100 * k + i, f"http://a.net/{part}/{i}", label) for k, part in enumerate(parts) for i in range(20)]
    found = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, bad boolean"), [("block", "a.net/es/"), ("block", "a.net/fr/")], blocked_column="bad").collect()
    assert {(r.template, r.verdict) for r in found} == {("/es/*", "block"), ("/fr/*", "block"), ("/*/*", "allow")}


@pytest.mark.parametrize("n", [12, 40])
def test_sections_are_told_apart_at_any_depth(spark, n):
    rows = [(1000 * bad + i, f"http://a.org/en/2024/05/{part}/x/{i}", None if i == 0 else bool(bad)) for bad, part in enumerate(["news", "casino"]) for i in range(n)]
    found = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, bad boolean"), [], blocked_column="bad").collect()
    assert {(r.template, r.verdict) for r in found} == {("/en/2024/05/news/x/*", "allow"), ("/en/2024/05/casino/x/*", "block")}


def test_license_notices_are_found_in_long_texts(spark):
    filler = [f"filler{i}" for i in range(3000)]
    mit = license_scan.NOTICES["MIT"][1].split()
    changed = [w if i not in (20, 45) else "changed" for i, w in enumerate(mit)]
    texts = [None, "", "Released under the MIT License", " ".join([*filler[:1777], *mit, *filler]), " ".join([*filler, *changed]), " ".join(mit[:30]), " ".join(filler), "released under the", "mit license"]
    rows = license_scan.scan_licenses(documents(spark, texts)).collect()
    assert {(r.doc_id, r.license) for r in rows} == {(2, "MIT"), (3, "MIT"), (4, "MIT")}
    assert next(r.first_word for r in rows if r.doc_id == 3) == 1777


def test_each_license_is_found_by_each_of_its_notices(spark):
    filler = " ".join(f"filler{i}" for i in range(300))
    wanted = [(name, text) for name, texts in license_scan.NOTICES.items() for text in texts]
    assert {"BSD-2-Clause", "BSD-3-Clause", "ISC", "LGPL-2.1", "AGPL-3.0", "GPL-2.0", "Unlicense", "CC0-1.0", "CC-BY-NC-SA-4.0", "CC-BY-ND-4.0"} <= set(license_scan.NOTICES)
    rows = license_scan.scan_licenses(documents(spark, [f"{filler} {text} {filler}" for _, text in wanted])).collect()
    found = defaultdict(set)
    for r in rows:
        found[r.doc_id].add((r.license, r.first_word))
    assert {i: found[i] for i in range(len(wanted))} == {i: {(name, 300)} for i, (name, _) in enumerate(wanted)}


def test_very_long_texts_get_the_ids_of_the_tokenizers_library(spark):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    # White space, which the pattern looks through, letters without an end, and a text of 20 million characters.
    texts = ["a" + " " * 1_000_000 + "b", "x" * 1_000_000, "x\r\n" + "\n \t" * 20_000 + "y" + "\u3000" * 10_001, "word and words " * 1_400_000]
    rows = {(r.doc_id, r.start): r for r in packing.pack(documents(spark, texts), capacity=1024, end_id=0).collect()}
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 0], dtype="<u4")
        pieces = sorted(start for doc, start in rows if doc == i)
        assert rows[i, 0].doc_tokens == len(ids) == sum(rows[i, start].length for start in pieces)
        assert all(rows[i, s].ids_crc32 == zlib.crc32(ids[s : s + rows[i, s].length].tobytes()) for s in pieces)


def test_pipeline_runs_in_stages(spark, small_tables):
    import corpus_pipeline

    windows = corpus_pipeline.run(spark, small_tables)
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality", "exact_dedup", "near_dedup", "packing"]
    assert 0 < windows.select("doc_id").distinct().count() < spark.read.parquet(f"{small_tables}/documents.parquet").count()
