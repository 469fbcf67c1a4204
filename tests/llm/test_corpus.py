"""Corpus operators on small rows made up for these tests: brute force, round trips and odd input."""

from __future__ import annotations

import gzip
import hashlib
import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark
from ledgerloom.llm import (decontamination, exact_duplicates, language_id, mixing, near_duplicates, personal_data,
                            quality, sharding, url_rules, warc)

DOCS = "doc_id long, text string, source string, kept string, shard int"
WORDS = "the quick brown fox jumps over a lazy dog while seven wizards brew strange potions near old towers".split()


def table(spark, rows, schema=DOCS):
    return spark.createDataFrame(rows, schema)


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    """Near and exact copies, empty texts, a very long one; ``kept`` and ``shard`` clash with result columns."""
    rng = random.Random(5)
    texts = [None, "", " \t\n", "one two", "One TWO", "x" * 300_000, prose(rng, 20_000)]
    for _ in range(12):
        base = prose(rng, 60).split()
        texts += [" ".join(base), " ".join(base)]
        for _ in range(4):
            edited = base.copy()
            for _ in range(rng.randrange(1, 4)):
                edited[rng.randrange(60)] = "edit" + str(rng.randrange(9))
            texts.append(" ".join(edited))
    return table(spark, [(i, t, [None, "", "a", "b"][i % 4], "x", 7) for i, t in enumerate(texts)]).cache()


def brute_force_components(rows, percent):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {d: d for d in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {d: low if r == high else r for d, r in root.items()}
    return {(d, len(s), root[d], root[d] == d) for d, s in sets.items()}


@pytest.mark.parametrize("percent", [85, 70])
def test_near_duplicates_equal_brute_force(documents, percent):
    got = near_duplicates.near_duplicates(documents, percent=percent, collections=14)
    assert {tuple(r) for r in got.collect()} == brute_force_components(
        [(r.doc_id, r.text) for r in documents.collect()], percent)


def test_exact_duplicates(spark, documents):
    rows = {r.doc_id: r for r in exact_duplicates.exact_duplicates(documents).collect()}
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    for doc_id, text in texts.items():
        same = [d for d, t in texts.items() if t == text]
        assert (rows[doc_id].keep_id, rows[doc_id].group_size, rows[doc_id].kept) == (max(same), len(same), doc_id == max(same))
    repeated = table(spark, [(1, "a", None, None, None)] * 3)
    assert sorted(r.kept for r in exact_duplicates.exact_duplicates(repeated).collect()) == [False, False, True]


@pytest.mark.parametrize("name,job,sql", [
    ("documents", exact_duplicates.duplicate_documents, exact_duplicates.DUPLICATE_DOCUMENTS_SQL),
    ("pages", url_rules.judged_pages, url_rules.JUDGED_PAGES_SQL)])
def test_matches_reference_sql(spark, odd_dir, name, job, sql):
    con = duck(odd_dir)
    con.execute(f"create view {name} as select * from read_parquet('{odd_dir}/{name}.parquet')")
    assert_same_rows(rows_of_spark(job(spark, odd_dir)), rows_of_duck(con, sql))


def test_url_rules_take_the_longest_fit(spark):
    rules = url_rules.rule_table(spark, [("example.com", "", "block"), ("example.com", "/ok/", "allow"), ("ads.*", "/", "block"),
                                         ("net", "/x", "block"), ("*.track.io", "/", "block")])
    urls = {"http://EXAMPLE.com": "example.com", "https://a.example.com/ok/1?q=/no": "example.com/ok/",
            "http://badexample.com/": None, "http://ads.shop.de/1": "ads.*/", "http://b.net/xyz": "net/x",
            "http://web.archive.org/web/2019/http://www.example.com/ok/x": None, "http://shop.org/go/www.b.net/x": None,
            "http://a.track.io/": "*.track.io/", "http://shop.org/go/a.track.io/": None,
            "example.com/ok/": None, None: None, "": None}
    got = url_rules.judge_urls(table(spark, [(u, "old") for u in urls], "url string, rule string"), rules)
    assert {r.url: r.rule for r in got.collect()} == urls


def test_mixing_reaches_targets_and_limits(spark):
    sizes = table(spark, [("a", 100), ("b", 10), (None, 1000), ("c", 0)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes, (5, 2, 1), 1.5, 2.0).collect()}
    assert got["a"] == 200 and got["b"] == 20 and got["c"] == 0 and got[None] == pytest.approx(1665 - 220)
    docs = table(spark, [(i, "w " * (1 + i % 7), "ab"[i % 2], None, None) for i in range(400)])
    rates = mixing.mixing_rates(docs)
    taken = mixing.mix_documents(docs).withColumn("n", mixing.word_count()).groupBy("source").agg(F.sum("n").alias("n"))
    target = {r.source: r.target for r in rates.collect()}
    assert all(abs(r.n - target[r.source]) <= 0.02 * target[r.source] for r in taken.collect())
    assert mixing.mix_documents(docs).columns == docs.columns


def test_sharding_fills_slots_and_moves_only_into_a_new_shard(documents):
    before = sharding.shard_documents(documents, shards=3, bucket_bytes=50_000).collect()
    after = {r.doc_id: r.shard for r in sharding.shard_documents(documents, shards=4).collect()}
    for shard in range(3):
        slots = [r.slot for r in before if r.shard == shard]
        assert sorted(slots) == list(range(len(slots)))
    assert len(before) == documents.count()
    assert all(after[r.doc_id] in (r.shard, 3) for r in before)


def test_warc_round_trip(spark, tmp_path):
    long = "é" * 70_000
    pages = table(spark, [(1, "http://a/", long), (2, None, long), (3, "http://b/\r\nX: y", "short"), (4, "u", "short"), (5, "u", None),
                          (6, "u", "WARC/1.1\r\n\r\n")], "page_id long, url string, html string")
    manifest = warc.write_warc(warc.record_chunks(pages, chunk_bytes=1000), str(tmp_path / "w"), file_bytes=10_000)
    rows = warc.read_warc(manifest, chunk_bytes=999).collect()
    stored = {}
    for r in sorted(rows, key=lambda r: (r.record_id, r.chunk_no)):
        stored[r.record_id] = stored.get(r.record_id, b"") + r.chunk
    assert stored == {1: long.encode(), 2: b"", 3: b"short", 4: b"short", 5: b"", 6: b"WARC/1.1\r\n\r\n"}
    last = {r.record_id: r for r in rows if r.last}
    assert (last[2].record_type, last[2].refers_to, last[2].payload_bytes) == ("revisit", 1, 140_000)
    assert last[2].payload_digest == last[1].running_digest and last[4].record_type == "response"


def test_decontamination_finds_changed_parameters(spark):
    item = ("Anna gives 12 of the apples to Ben while the mother of Anna walks slowly back home with many more baskets "
            "of fruit")
    changed = item.replace("Anna", "Carl").replace("12", "40").replace("Ben", "Dora")
    mixed = item.replace("Anna gives", "Carl gives").replace("of Anna", "of Emil")
    docs = table(spark, [(1, f"Some words. {item} More.", None, None, None), (2, f"intro {changed} end", None, None, None),
                         (3, item.upper(), None, None, None), (4, "a clean text about apples", None, None, None),
                         (5, None, None, None, None), (6, mixed, None, None, None)])
    benchmark = table(spark, [(9, item), (10, "short one"), (11, None)], "item_id long, text string")
    found = {r.doc_id: r.changed_slots for r in decontamination.benchmark_leaks(docs, benchmark).collect()}
    assert found[1] == 0 and found[2] == 3 and found[3] == 0 and not {4, 5, 6} & set(found)


def leaks(spark, items, texts):
    """(document, item) pairs by their places in the lists."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, benchmark).collect()}


def test_decontamination_finds_short_items_and_those_full_of_numbers(spark):
    items = ["A car goes 60 km in 2 hours and 90 km in 3 hours. Find its speed in km per hour.",
             "What is the capital city of France?", "2 + 2 = 4"]
    texts = [f"Well then. {item} Thanks." for item in items] + ["A car goes to the capital city in 2 hours, 2 of them 4"]
    assert leaks(spark, items, texts) == {(0, 0), (1, 1), (2, 2)}


def test_decontamination_drops_only_windows_whose_slots_disagree(spark):
    items = ["we know that Anna gives some of the apples to her mother while Anna walks slowly back home",
             "there are 5 apples in the basket and also 5 pears on the old table near the door"]
    texts = [items[0].replace("while Anna", "while Emil"), items[1].replace("5 apples", "7 apples").replace("5 pears", "9 pears")]
    assert leaks(spark, items, texts) == {(0, 0), (1, 1)}


def test_decontamination_finds_a_long_passage_of_a_longer_item(spark):
    words = prose(random.Random(3), 90).split()
    texts = [" ".join(["so", *words[40:60], "end"]), " ".join(["so", *words[40:45], "end"])]
    assert leaks(spark, [" ".join(words)], texts) == {(0, 0)}


def test_language_and_quality_on_held_out_rows(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang", "text")
    found = language_id.document_languages(spark, sf_dir).join(docs, "doc_id").filter("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.97 * len(found)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = quality.document_quality(spark, sf_dir).join(labels, "doc_id").filter("held_out").collect()
    assert sum(r.quality == r.predicted for r in scored) >= 0.9 * len(scored)


def test_texts_without_letters_are_undetermined(spark, documents):
    odd = table(spark, [(1, None), (2, ""), (3, "12 !?"), (4, "the fox")], "doc_id long, text string")
    labelled = documents.select("doc_id", "text", F.lit("en").alias("lang"))
    got = {r.doc_id: r.lang_pred for r in language_id.identify_languages(odd, labelled, min_count=1).collect()}
    assert got == {1: "und", 2: "und", 3: "und", 4: "en"}


def test_personal_data_masks_disclosing_terms(spark):
    # Names, addresses and numbers are made up for the test.
    contexts = ["please write to", "the invoice went to", "a parcel waits for", "questions are answered by"]
    rows = [(i, f"{c} Zelenka at zz@example.org today", None, None, None) for i, c in enumerate(contexts)]
    rows += [(10 + i, f"plain text number {i} for filling, written today", None, None, None) for i in range(60)]
    rows += [(90, "4111 1111 1111 1111 and 999.1.1.1 and 10.0.0.255, +49 (30) 1234-567.", None, None, None), (91, None, None, None, None)]
    found = personal_data.find_personal_data(table(spark, rows)).cache()
    kinds = {r.doc_id: [s.kind for s in r.spans] for r in found.collect()}
    assert kinds[0] == ["term", "email"] and kinds[90] == ["card", "ip", "phone"] and kinds[91] == [] and kinds[10] == []
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(found).collect()}
    assert masked[0] == "please write to <TERM> at <EMAIL> today" and masked[10] == rows[4][1]


def test_personal_data_masks_terms_of_rare_entities_and_far_terms(spark):
    # Names and addresses are made up for the test.
    filling = "plain text for filling written today with nothing else in it "
    texts = ["plain text for Zelenka zz@example.org written today"]
    texts += [f"Marbolo {filling * 3} {c} mm@example.org today" for c in ("apples", "pears", "plums", "grapes")]
    texts += [filling + str(i) for i in range(400)]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    terms = {r.doc_id: [s.value for s in r.spans if s.kind == "term"] for r in found.collect()}
    assert terms[0] == ["Zelenka"] and all(terms[i] == ["Marbolo"] for i in range(1, 5)) and not terms[9]


@pytest.fixture(scope="module")
def odd_documents(spark):
    """NULL and repeated doc_ids, repeated rows, NULL in every column."""
    line, other = " ".join(WORDS), "another text of many words that " + " ".join(reversed(WORDS))
    return table(spark, [(None, None, None, None, None), (None, line, None, None, None), (None, line, "a", "x", 1),
                         (1, line, "a", "x", 1), (1, line, "a", "x", 1), (1, other, "b", "x", 1), (5, other, "b", None, 1),
                         (2, None, None, "x", 1), (3, "", "", "", 1), (7, line + " end", "a", "x", 1)]).cache()


def test_dropping_near_duplicates_leaves_one_row_of_each_group(odd_documents):
    left = near_duplicates.drop_near_duplicates(odd_documents, percent=80)
    texts = {r.doc_id: r.text for r in odd_documents.filter("doc_id in (2, 3, 5)").collect()}
    got = [(r.doc_id, r.text) for r in left.collect()]
    assert left.columns == odd_documents.columns
    assert [d for d, t in got if not t] and sum(not t for _, t in got) == 3
    assert sorted(d for d, t in got if t) == [1, 1] and (1, texts[5]) in got


def test_dropping_leaks_judges_each_text(spark, odd_documents):
    benchmark = table(spark, [(None, None), (None, " ".join(WORDS)), (4, " ".join(WORDS)), (4, " ".join(WORDS))],
                      "item_id long, text string")
    left = decontamination.drop_leaked(odd_documents, benchmark).collect()
    assert sorted((r.doc_id for r in left if r.text)) == [1, 5] and len(left) == 5


@pytest.mark.parametrize("packed", [True, False])
def test_archives_of_other_writers(spark, tmp_path, packed):
    # A made-up crawl: a description of the archive, a request, its response, a later visit, and a file that is no HTTP message.
    body = "<p>é</p>\r\n\r\nWARC/1.0\r\n" * 50
    page = ("HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + body).encode()
    records = [
        ("warcinfo", "a1", "Content-Type: application/warc-fields", b"software: made up\r\n"),
        ("request", "a2", "content-type:application/http; msgtype=request\r\nWARC-Target-URI: http://a.example/", b"GET / HTTP/1.1\r\nHost: a.example\r\n\r\n"),
        ("response", "a3", "Content-Type: application/http; msgtype=response\r\nWARC-Target-URI: <http://a.example/>\r\nWARC-Payload-Digest: sha1:ABC", page),
        ("revisit", "a4", "Content-Type: application/http\r\nWARC-Refers-To: <urn:uuid:a3>\r\nWARC-Profile: x\r\n  y", b"HTTP/1.1 304 Not Modified\r\n"),
        ("resource", "a5", "Content-Type: text/plain", b"")]
    whole = [f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{uri}>\r\nWARC-Date: 2026-01-01T00:00:00Z\r\n{more}\r\n"
             f"Content-Length: {len(content)}\r\n\r\n".encode() + content + b"\r\n\r\n" for kind, uri, more, content in records]
    path = tmp_path / ("crawl.warc.gz" if packed else "crawl.warc")
    path.write_bytes(b"".join(gzip.compress(r) if packed else r for r in whole))
    rows = warc.read_warc(spark.createDataFrame([(str(path),)], "path string"), chunk_bytes=100).collect()
    stored = {}
    for r in sorted(rows, key=lambda r: (r.record_uri, r.chunk_no)):
        stored[r.record_uri[-2:]] = stored.get(r.record_uri[-2:], b"") + r.chunk
    assert stored == {"a1": b"software: made up\r\n", "a2": b"", "a3": body.encode(), "a4": b"", "a5": b""}
    last = {r.record_uri[-2:]: r for r in rows if r.last}
    assert last["a3"].running_digest == hashlib.sha256(body.encode()).hexdigest()
    assert (last["a3"].target_uri, last["a3"].payload_digest, last["a3"].payload_bytes) == ("http://a.example/", "sha1:ABC", len(body.encode()))
    assert last["a3"].http_head == "HTTP/1.1 200 OK\nContent-Type: text/html" and last["a2"].http_head.startswith("GET / ")
    assert (last["a4"].refers_to_uri, last["a4"].payload_bytes, last["a4"].record_id) == ("urn:uuid:a3", None, None)


def test_archive_of_pages_without_id(spark, tmp_path):
    body = "y" * 200
    pages = table(spark, [(None, None, None), (None, "u", body), (3, "u", body), (3, "u", body), (4, "u", body)],
                  "page_id long, url string, html string")
    rows = warc.read_warc(warc.write_warc(warc.record_chunks(pages), str(tmp_path / "w"))).collect()
    assert sorted((r.record_id or 0, r.record_type, r.refers_to or 0, r.payload_bytes) for r in rows) == [
        (0, "response", 0, 0), (0, "response", 0, 200), (3, "response", 0, 200), (3, "response", 0, 200),
        (4, "revisit", 3, 200)]


def test_rows_with_nulls_and_repeats_are_all_judged(spark, odd_documents):
    labels = table(spark, [(None, 1), (1, None), (1, 1), (2, 0)], "doc_id long, quality int")
    n = odd_documents.count()
    assert exact_duplicates.exact_duplicates(odd_documents).filter("kept").count() == 4
    assert quality.quality_scores(odd_documents, quality.learn_quality(odd_documents, labels)).filter(
        "score between 0 and 1").count() == n
    placed = sharding.shard_documents(odd_documents, shards=2)
    assert placed.select("shard", "slot").distinct().count() == n
    assert placed.columns == ["doc_id", "text", "source", "kept", "shard", "slot"]
    assert personal_data.find_personal_data(odd_documents).count() == n
    assert mixing.mix_documents(odd_documents).groupBy(*odd_documents.columns).count().filter("count > 4").count() == 0


def test_empty_tables(spark):
    docs, pages = table(spark, []), table(spark, [], "page_id long, url string, html string")
    benchmark, labels = table(spark, [], "item_id long, text string"), table(spark, [], "doc_id long, quality int")
    results = [near_duplicates.near_duplicates(docs), exact_duplicates.exact_duplicates(docs), mixing.mix_documents(docs),
               sharding.shard_documents(docs), decontamination.benchmark_leaks(docs, benchmark),
               quality.quality_scores(docs, quality.learn_quality(docs, labels)), personal_data.find_personal_data(docs),
               language_id.identify_languages(docs, docs.withColumn("lang", F.lit("x"))), warc.record_chunks(pages),
               url_rules.judge_urls(pages, url_rules.rule_table(spark, url_rules.RULES))]
    assert [r.count() for r in results] == [0] * len(results)
