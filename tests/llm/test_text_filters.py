"""Benchmark passages, source mixes, secrets, URL lists and quality counts."""

from __future__ import annotations

import collections
import datetime as dt
import random
import re

import numpy as np

from clubledger.llm import adaptive_rules, decontamination, mixing, secret_scan, url_lists
from clubledger.llm.fm_index import FMIndex
from llm.rows import corpus, odd_texts, prose, with_odd_rows


def test_fm_index_finds_every_occurrence():
    rng = random.Random(1)
    text = np.array([s for _ in range(30) for s in [*(rng.randint(1, 4) for _ in range(rng.randint(1, 40))), 0]])
    phrases = np.array([[rng.randint(1, 5) for _ in range(3)] for _ in range(40)])
    which, at = FMIndex(text).search(phrases)
    want = {(p, i) for p, phrase in enumerate(phrases) for i in range(len(text) - 2) if (text[i : i + 3] == phrase).all()}
    assert set(zip(which.tolist(), at.tolist())) == want and len(at) == len(want)


def test_benchmark_passages_are_found_and_cut(spark, monkeypatch):
    item, short = prose(30, 25), "Zwölf kurze Wörter"
    words = item.split()
    texts = [prose(31, 40) + ". " + item.upper() + "! " + prose(32, 20), " ".join(words[3:13]), " ".join(words[3:12]),
             "so: zwölf, kurze (Wörter) da", *odd_texts()]
    benchmark = spark.createDataFrame([(10, item), (9, short), (8, None), (7, " .. "), (None, prose(33, 12))], "item_id long, text string")
    docs = with_odd_rows(spark, corpus(spark, texts))
    for block in (16_000_000, 10):  # all items in one pass, and a pass for each
        monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
        found = docs.select("doc_id", decontamination.passages(docs["text"], benchmark).alias("f")).select("doc_id", "f.*")
        found = {r["doc_id"]: r for r in found.collect() if r["doc_id"]}
        assert [found[i]["items"] for i in range(1, 5)] == [["10"], ["10"], [], ["9"]]
        assert [(found[i]["starts"], found[i]["ends"]) for i in range(1, 5)] == [([40], [65]), ([0], [10]), ([], []), ([1], [4])]
        cut = decontamination.remove_passages(docs, benchmark)
        assert cut.columns == docs.columns and cut.count() == docs.count()
        kept = {r["doc_id"]: r["text"] for r in cut.collect() if r["doc_id"]}
        assert kept[1] == prose(31, 40) + ". ! " + prose(32, 20) and kept[2] == "" and kept[4] == "so: ) da"
        assert [kept[i] for i in range(5, len(texts) + 1)] == texts[4:]


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    docs = corpus(spark, [prose(i, rng.choice([5, 50, 300])) for i in range(240)] + [None, "", prose(9, 2500)])
    rows = mixing.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    sizes, targets, taken = collections.Counter(), {}, collections.Counter()
    for r in rows:
        assert 0 <= r["copies"] <= 2
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        targets[r["source"]] = r["target"]
    total = sum(sizes.values())
    want, weights = {}, {"a": 5, "b": 2, None: 1}
    while len(want) < 3:  # shares by weight; whoever is over its limit stops there
        left = 1.5 * total - sum(want.values())
        shares = {s: left * w / sum(v for k, v in weights.items() if k not in want) for s, w in weights.items() if s not in want}
        over = {s: 2 * sizes[s] for s, share in shares.items() if share > 2 * sizes[s]}
        want |= over or shares
    for source in weights:
        assert abs(targets[source] - want[source]) < 1e-6 * total
        assert abs(taken[source] - want[source]) <= 0.01 * want[source]


def test_mix_of_odd_rows(spark):
    docs = with_odd_rows(spark, corpus(spark, odd_texts()))
    assert mixing.mix_sources(docs).count() == docs.count()
    mixed = mixing.mixed_corpus(docs)
    assert mixed.columns == docs.columns and 0 < mixed.count() <= 2 * docs.count()
    assert mixing.mixed_corpus(docs.limit(0)).count() == 0


def test_secrets_are_replaced_and_checksums_stay(spark):
    # All credentials are made up for this test.
    leaked = 'set token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" here, commit 14dbebab91ab85687d33eeaaf9ac699e1188f963 stays'
    docs = with_odd_rows(spark, corpus(spark, [leaked, leaked + leaked, "call 2669109448945250 and ask", *odd_texts()]))
    forest = secret_scan.train_forest(secret_scan.starter_findings(spark))
    clean = secret_scan.redact_secrets(docs, forest)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    texts = {r["doc_id"]: r["text"] for r in clean.collect() if r["doc_id"]}
    want = leaked.replace("04dbebab91ab85687d33eeaaf9ac699e1188f962", "<SECRET>")
    assert texts[1] == want and texts[2] == want + want
    assert [texts[i] for i in range(4, 4 + len(odd_texts()))] == odd_texts()


def test_values_after_an_equals_sign_are_judged(spark):
    # All credentials are made up for this test.
    one, two = "04dbebab91ab85687d33eeaaf9ac699e1188f962", "wJq7rXUtnFEMI7K2MDENGbPxRfiCYzk3mpl5KEY"
    cases = [(f"api_key={one}", [one]), (f"AUTH_TOKEN={two}==\nPORT=1", [two + "=="]), (f"aws_secret_access_key={two}", [two]),
             (f"https://www.example.org/a?page=2&token={one}&access_token={two}#top", [one, two]), (f"storage2_secret_access_key={two}=", [two + "="]),
             (f"checksum={one}", []), ("https://www.example.org/?order_id=2669109448945250&page=2", [])]
    docs = corpus(spark, [text for text, _ in cases])
    forest = secret_scan.train_forest(secret_scan.starter_findings(spark))
    judged = secret_scan.judge_findings(secret_scan.findings(docs, "doc_id"), forest).where("probability >= 0.5").collect()
    clean = {r["doc_id"]: r["text"] for r in secret_scan.redact_secrets(docs, forest).collect()}
    for i, (text, secrets) in enumerate(cases, 1):
        assert sorted(r["value"] for r in judged if r["doc_id"] == i) == sorted(secrets)
        for secret in secrets:
            text = text.replace(secret, "<SECRET>")
        assert clean[i] == text


def test_forest_separates_findings_it_has_not_seen(spark):
    labelled = secret_scan.starter_findings(spark, 3000)
    trained = secret_scan.train_forest(labelled.limit(1500))
    judged = secret_scan.judge_findings(labelled.subtract(labelled.limit(1500)), trained)
    wrong = judged.where("(probability >= 0.5) <> (label = 1)").count()
    assert wrong <= 0.03 * judged.count()


def test_captures_are_judged_by_the_list_of_their_day(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    entries = [("spam.example", day(5), True), ("spam.example", day(9), False), ("www.spam.example", day(7), True),
               ("SPAM.example ", day(20), True), ("spam.example", day(20), False), (None, day(1), True), ("x.example", None, True)]
    times = [(1, 4, False), (2, 5, True), (3, 8, True), (4, 9, True), (5, 25, True)]
    captures = [(i, "https://www.spam.example/a?b#c", day(d)) for i, d, _ in times]
    captures += [(6, "http://u@Spam.Example:80/", day(9)), (7, None, day(9)), (8, "nonsense", day(9)), (9, "http://x.example/", None), (2, *captures[1][1:])]
    found = url_lists.judge_captures(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
                                     spark.createDataFrame(entries, "domain string, at timestamp, blocked boolean")).collect()
    assert len(found) == len(captures)
    blocked = {r["page_id"]: r["blocked"] for r in found}
    assert blocked == {i: b for i, _, b in times} | {6: False, 7: False, 8: False, 9: False}
    assert {r["page_id"]: r["by_domain"] for r in found}[3] == "www.spam.example"


def test_quality_counts_match_a_plain_count(spark):
    texts = [prose(40, 80), (prose(41, 12) + "\n") * 9, "# a | b $ c\n \n# a | b $ c\nx y x y x y x", *odd_texts()]
    docs = with_odd_rows(spark, corpus(spark, texts))
    rows = adaptive_rules.judge_quality(docs).collect()
    assert len(rows) == docs.count()
    found = {r["doc_id"]: tuple(r)[1:7] for r in rows}
    for i, text in enumerate(texts, 1):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        inside = {k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in (i, i + 1, i + 2)}
        assert found[i] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                            len(inside), len(words) < 50 or 100 * len(inside) > 50 * len(words))


def test_limits_follow_the_group(spark):
    plain = [prose(i, 80) for i in range(300)]
    coded = [" ".join(w + "$" for w in prose(i, 80).split()) for i in range(300, 600)]
    rows = [(i, t, "en", "prose" if i < 300 else "code", 0) for i, t in enumerate(plain + coded)]
    rows.append((1000, coded[0], "en", "prose", 0))
    kept = {r["doc_id"]: r["kept"] for r in adaptive_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")).collect()}
    assert not kept.pop(1000) and all(kept.values())


def test_limits_do_not_jump_with_the_size_of_a_group(spark):
    # A group of coded texts is judged alike at 99 and at 100 documents, and its odd one out is found.
    coded = lambda i: " ".join(w + "$" for w in prose(i, 80).split())
    plain = [(i, prose(i, 80), "en", "prose") for i in range(300)]
    for n in (99, 100):
        rows = plain + [(1000 + i, coded(i), "en", "code") for i in range(n)] + [(5000, coded(7).replace("$", "$" * 12), "en", "code")]
        kept = {r["doc_id"]: r["kept"] for r in adaptive_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
        assert not kept.pop(5000) and all(kept.values())
    assert adaptive_rules.judge_quality(spark.createDataFrame(plain, "doc_id long, text string, lang string, source string").limit(0)).count() == 0
