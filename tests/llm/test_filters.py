"""Toxicity, benchmark leaks, URLs, language and mixing on made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from reelspark.llm import decontamination, language_id, mixing, toxicity, url_filter
from reelspark.llm.common import hash_share


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_automaton_equals_edit_distance():
    rng, terms = random.Random(5), ["abcab$", "bcaac$", "caabb"]
    automaton = toxicity.TermAutomaton(terms)
    for _ in range(3000):
        word = "".join(rng.choices("abc", k=rng.randint(1, 8)))
        found = automaton.match(word)
        for n, term in enumerate(terms):
            best = min(edits((word + "$")[:k], term) for k in range(len(word) + 2))
            assert found.get(n, 2) == min(best, 2), (word, term)


def toxic_rows():
    """Made-up texts; 'grunkle' and words that begin with 'zorba' mark the toxic ones."""
    rng, rows = random.Random(7), []
    for i in range(400):
        words = ["".join(rng.choices("aeioulmnst", k=6)) for _ in range(30)]
        if i % 4 == 0:
            words[3], words[9] = "grunkle", "zorba" + rng.choice(["ne", "li", "tu", "mos"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return rows


def test_toxicity_learns_terms_and_tells_quotation_from_abuse(spark):
    model = toxicity.train(spark.createDataFrame(toxic_rows(), "doc_id long, text string, toxic int"))
    assert set(model.terms) == {"grunkle$", "zorba"}
    assert model.score("you are a grunkle and zorbatti") > 0.5 > model.score("nothing of that kind")
    assert model.score("a grunkel, a grunkle") > model.score('they said "a grunkle" to him')
    docs = spark.createDataFrame([(1, None, 1), (2, "", 2), (3, "grunkle zorbane " * 20_000, 3), (None, "fine", 4)], "doc_id long, text string, score int")
    got = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert got[1] == got[2] == got[None] < 0.5 < got[3]
    assert {r.doc_id for r in toxicity.drop_toxic(docs, model).collect()} == {1, 2, None}
    one_label = spark.createDataFrame([(1, "a", 0), (2, "b", None)], "doc_id long, text string, toxic int")
    assert toxicity.train(one_label).score("grunkle") < 0.5


def test_rare_terms_are_learned_but_not_from_near_copies(spark):
    """Made-up texts: 'blorvick' marks 9 of 512 toxic ones, of which 12 are near-copies of another."""
    rng, texts = random.Random(8), []
    for i in range(2000):
        words = ["".join(rng.choices("aeioulmnst", k=6)) for _ in range(30)]
        if i % 4 == 0:
            words[3] = "blorvick" if i < 36 else "grunkle"
        texts.append((" ".join(words), int(i % 4 == 0)))
    copied = ["grunkle", *("".join(rng.choices("bcdfghjkpq", k=6)) for _ in range(29))]
    texts += [(" ".join([*copied[: k + 5], f"other{k}", *copied[k + 6 :]]), 1) for k in range(12)]
    model = toxicity.train(spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, text string, toxic int"))
    assert set(model.terms) == {"blorvick$", "grunkle$"}
    assert model.score("what a blorvick") > 0.5 > model.score(" ".join(copied[1:]))


def test_a_footer_under_all_texts_hides_no_insult(spark):
    """Made-up texts: 'grunkle' marks the toxic half; all texts end with the same 25 words."""
    rng, rows = random.Random(9), []
    footer = " ".join("".join(rng.choices("bcdfghjkpq", k=6)) for _ in range(25))
    for i in range(400):
        words = ["".join(rng.choices("aeioulmnst", k=6)) for _ in range(30)]
        rows.append((i, " ".join([*words, "grunkle" if i % 2 else "plain", footer]), i % 2))
    model = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert model.terms == ["grunkle$"]
    assert model.score("grunkle") > 0.5 > model.score(footer)


def test_quotations_are_paired_over_the_line():
    def weight(text):
        return toxicity.abuse_weight(text, at := text.index("grunkle"), at + 7, toxicity.quotations(text))

    long = "word after word " * 30
    assert weight(f'"{long}" grunkle, and "more {long}"') == 1
    assert weight(f'"{long} grunkle {long}" is in the text') == 0.4
    assert weight(f'he wrote "{long} grunkle"') == 0.2
    assert weight('an inch is 1"\nyou grunkle, "he" said') == 1


def test_leaks_are_found_in_any_order(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards brew tea"
    docs = [
        (1, f"before {item.upper()}! after"), (2, "while seven wizards brew tea, and: the quick brown fox jumps over the lazy dog"),
        (3, "the quick brown fox jumps over nothing at all"), (4, None), (5, ""), (None, item), (6, "word " * 200_000 + item),
    ]
    docs = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([(10, item), (11, "too short"), (12, None), (13, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, bench).collect()}
    assert found == {(1, 10), (2, 10), (None, 10), (6, 10)}
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, bench).collect()} == {3, 4, 5}
    assert decontamination.contaminated(docs, bench.limit(0)).count() == 0
    assert decontamination.contaminated(docs.limit(0), bench).count() == 0


def test_leaks_in_scripts_without_spaces_and_short_items(spark):
    """Made-up items in Chinese and Thai, and one of two words."""
    chinese, thai = "河边的磨坊去年重建,现在又开始磨面粉了", "โรงสีริมแม่น้ำสร้างใหม่ปีที่แล้ว"
    docs = [(1, f"他说:“{chinese}。”然后走了"), (2, "河边的树很高"), (3, thai * 2), (4, "Grey, herons!"), (5, "two grey herons by the river"), (6, "grey")]
    bench = spark.createDataFrame([(10, chinese), (11, thai), (12, "grey herons")], "item_id long, text string")
    found = decontamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 10), (3, 11), (4, 12)}


def test_common_phrases_lose_no_leak(spark):
    """Made-up items that all begin with one phrase, cut up and mixed into documents, against tiling all pairs."""
    rng = random.Random(11)
    words = ["".join(rng.choices("aeioulmnst", k=5)) for _ in range(300)]
    phrase = "which of the following is true about".split()
    items = [phrase + rng.choices(words, k=rng.randint(0, 25)) for _ in range(40)]
    docs = []
    for i in range(200):
        item = rng.choice(items)
        cut, size = rng.randint(0, len(item)), rng.randint(3, len(item))
        docs.append(rng.choices(words, k=5) + item[cut:] + rng.choices(words, k=rng.randint(0, 3)) + item[: min(cut, size)] + phrase)
    got = decontamination.contaminated(
        spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(items)], "item_id long, text string"),
    )
    number = {w: n for n, w in enumerate([*words, *phrase], 1)}
    texts, parts = ([[number[w] for w in row] for row in rows] for rows in (docs, items))
    want = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(parts) if decontamination.tile(item, text, 5) >= 0.8 * len(item)}
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want
    assert 200 < len(want) < 8000


def test_tiling_marks_no_word_twice():
    assert decontamination.tile([1, 2, 3, 1, 2, 3], [1, 2, 3], 3) == 3
    assert decontamination.tile([1, 2, 3, 4, 5, 6, 7], [5, 6, 7, 0, 1, 2, 3, 4], 3) == 7
    assert decontamination.tile([1] * 6, [1] * 20, 3) == 6


def test_urls(spark):
    urls = [
        (1, "http://www.a.com/en/x?q"), (2, "HTTP://A.com/en/"), (3, "https://bad.org"), (4, "no scheme"), (5, None), (6, "http://new.bad.org/?a/b"),
        (7, "http://notcom/"), (8, "http://u.co.uk:80/p#f"),
    ]
    pages = spark.createDataFrame(urls, "page_id long, url string")
    outcomes = spark.createDataFrame([("bad.org", False)] * 60 + [("good.net", True)] * 60 + [("x", None)], "host string, good boolean")
    rules = [("com", "/", "allow"), ("a.com", "/en/", "block"), ("www.a.com", "/en/", "allow")]
    got = {r.page_id: r for r in url_filter.judge_urls(pages, outcomes, rules).collect()}
    assert [(got[i].host, got[i].path) for i in (1, 3, 4, 5, 6, 8)] == [("www.a.com", "/en/x"), ("bad.org", ""), ("", ""), ("", ""), ("new.bad.org", "/"), ("u.co.uk:80", "/p")]
    assert [got[i].rule for i in (1, 2, 3, 7)] == ["www.a.com/en/", "a.com/en/", None, None]
    assert [got[i].verdict for i in range(1, 9)] == ["allow", "block", "block", "allow", "allow", "block", "allow", "allow"]


def test_prior_strength_is_fitted(spark):
    rng = np.random.default_rng(4)
    for strength in (5, 50):
        good = rng.binomial(40, rng.beta(0.7 * strength, 0.3 * strength, 4000))
        hosts = spark.createDataFrame([(int(g), 40 - int(g)) for g in good], "good long, bad long")
        prior = hosts.agg(url_filter.beta_prior(hosts["good"], hosts["bad"]).alias("p")).first().p
        assert abs(prior.rate - 0.7) < 0.02 and abs(prior.strength / strength - 1) < 0.2
    assert hosts.limit(0).agg(url_filter.beta_prior(hosts["good"], hosts["bad"]).alias("p")).first().p.strength is not None


def test_a_host_with_a_third_of_all_pages_hides_no_bad_hosts(spark):
    hosts = spark.range(1000).selectExpr("concat('h', id, '.com') as host", "id % 10 > 0 as good", "20 as n")
    big = spark.createDataFrame([("big.com", True, 9000), ("big.com", False, 1000)], "host string, good boolean, n int")
    outcomes = hosts.unionByName(big).selectExpr("host", "good", "explode(sequence(1, n)) as _n").drop("_n")
    pages = hosts.unionByName(big.limit(1)).selectExpr("xxhash64(host) as page_id", "concat('http://', host, '/') as url")
    blocked = {r.host for r in url_filter.judge_urls(pages, outcomes, [("other.net", "/", "block")]).where("verdict = 'block'").collect()}
    assert blocked == {f"h{i}.com" for i in range(0, 1000, 10)}


def test_a_hosts_outcomes_count_once(spark):
    outcomes = [("six.org", False)] * 6 + [(f"h{i}.com", i % 5 > 0) for i in range(400) for _ in range(4)]
    rated = url_filter.host_reputation(spark.createDataFrame(outcomes, "host string, good boolean")).where("host = 'six.org'").first()
    prior = rated.alpha / (rated.alpha + rated.beta - 6)
    assert abs(prior - 0.8) < 0.01


def languages(n: int, seed: int) -> list[tuple]:
    """Made-up texts of three languages with letters of their own."""
    rng = random.Random(seed)
    letters = {"en": "ethoan", "de": "enirüch", "fr": "éaisuel"}
    return [(i, " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(20)), lang) for i in range(n) for lang in [rng.choice(list(letters))]]


def test_language_id_on_unseen_texts(spark):
    schema = "doc_id long, text string, lang string"
    model = language_id.train(spark.createDataFrame(languages(300, 1) + [(900, None, "en"), (901, "x", None)], schema))
    unseen = languages(200, 2)
    got = {r.doc_id: r for r in language_id.identify(spark.createDataFrame(unseen + [(900, None, "en"), (901, "12 ² ½ ① !", "en"), (902, "", None)], schema), model).collect()}
    assert np.mean([got[i].lang_pred == lang for i, _, lang in unseen]) > 0.97
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in got.values())


def test_rates_meet_targets(spark):
    docs = spark.createDataFrame(languages(300, 3) + [(900, None, None)], "doc_id long, text string, lang string")
    rows = mixing.mix(docs, docs, "lang", {"en": 1.0, "de": 2.0, "fr": 1.0}).collect()
    assert len(rows) == 301 and all(r.rate >= 0 for r in rows)
    tokens = {d: sum(r.expected_tokens * r.domains[d] for r in rows) for d in ("en", "de", "fr")}
    assert all(abs(tokens[d] / sum(tokens.values()) - s) < 0.005 for d, s in (("en", 0.25), ("de", 0.5), ("fr", 0.25)))
    assert mixing.mix(docs.limit(0), docs.limit(0), "lang").count() == 0


def nearest_totals(p: np.ndarray, n: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Domain totals closest to the target that nonnegative rates reach, by very many small steps."""
    a, rate = p.T * n, np.ones(len(n))
    step, ahead = 1 / np.linalg.eigvalsh(a @ a.T)[-1], rate
    for k in range(100_000):
        new = np.maximum(0, ahead - step * (a.T @ (a @ ahead - target)))
        rate, ahead = new, new + k / (k + 3) * (new - rate)
    return a @ rate


@pytest.mark.parametrize("weights", [[0.7, 0.1, 0.1, 0.1], [0.97, 0.01, 0.01, 0.01], [0.0, 0.0, 0.0, 1.0]])
def test_rates_are_the_least_squares_fit(spark, weights):
    rng = np.random.default_rng(6)
    p, n = rng.dirichlet([0.9] * 4, 40), rng.integers(1, 400, 40)
    p = 0.25 * p + 0.75 * np.array([0.1, 0.2, 0.3, 0.4])  # soft memberships: some targets are out of reach
    rows = spark.createDataFrame([(i, int(t), x.tolist()) for i, (t, x) in enumerate(zip(n, p))], "doc_id long, n_tokens long, posterior array<double>")
    rated = mixing.fit_rates(rows, weights).collect()
    assert all(r.rate >= 0 for r in rated)
    got, target = sum(np.array(r.posterior) * r.expected_tokens for r in rated), np.array(weights) * n.sum()
    best = np.linalg.norm(nearest_totals(p, n.astype(float), target) - target)
    assert np.linalg.norm(got - target) <= best + 0.003 * n.sum()


def test_small_shares_select_rows(spark):
    ids = spark.range(20_000_000)
    assert 5 <= ids.where(hash_share(1e-6, "id")).count() <= 45
    assert ids.limit(1000).where(hash_share(1.0, "id")).count() == 1000
