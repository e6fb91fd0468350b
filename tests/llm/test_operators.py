"""Training-data operators on small tables, against brute force or known results."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
from pyspark.sql import functions as F

from invrecon.llm import mixing, personal_data, quality, simhash, toxicity, url_filter, vector_search


def test_covering_masks_spare_any_two_bits():
    masks = simhash.covering_masks()
    for pair in itertools.combinations(range(64), 2):
        bits = sum(1 << i for i in pair)
        assert any(mask & bits == 0 for mask in masks)


def test_fingerprints_within_two_bits_are_linked(spark):
    rng = random.Random(4)
    prints = {0}
    while len(prints) < 150:
        value = rng.choice(sorted(prints)) if rng.random() < 0.7 else rng.getrandbits(64)
        for _ in range(rng.randrange(5)):
            value ^= 1 << rng.randrange(64)
        prints.add(value)
    signed = {value - (1 << 64) if value >> 63 else value for value in prints}
    near = {frozenset((a, b)) for a, b in itertools.combinations(signed, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    found = [(row.a, row.b) for row in simhash.links(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()]

    def groups(pairs):
        of = {v: {v} for v in signed}
        for a, b in pairs:
            if of[a] is not of[b]:
                of[a] |= of[b]
                for v in of[a]:
                    of[v] = of[a]
        return {frozenset(group) for group in of.values()}

    assert groups(found) == groups(map(tuple, near))


def test_near_duplicates_of_odd_rows(documents):
    rows = simhash.near_duplicates(documents((5, "a b c d"), (3, "A B C D"), (7, None), (6, " \n"), (8, "x"), (8, "x"),
                                             (None, "a b c d"))).collect()
    groups = sorted((row.doc_id or 0, row.component_id) for row in rows)
    assert groups == [(0, 3), (3, 3), (5, 3), (6, 6), (7, 6), (8, 8), (8, 8)]


def test_personal_data_is_found_by_pattern_and_context(documents):
    # All names, numbers and addresses here are made up for the test.
    known = [(i, f"text {i} and write to p{i}@mail.example today") for i in range(8)]
    new = (20, "please write to jo(at)host-7 today")
    other = (21, "é 4111 1111 1111 1111, 10.0.0.256 10.0.0.1 +1 (555) 010-9999")
    rows = {row.doc_id: row for row in personal_data.personal_data(documents(*known, new, other, (22, None))).collect()}
    spans = lambda found: [(s.start, personal_data.KINDS[s.kind], s.end) for s in found]
    assert spans(rows[20].known) == [] and spans(rows[20].learnt) == [(16, "email", 28)]
    assert sorted(spans(rows[21].known)) == [(2, "card", 21), (34, "ip", 42), (43, "phone", 60)]
    assert rows[22].known == rows[22].learnt == []


def test_personal_data_is_learnt_in_lists_of_contacts(documents):
    # All numbers here are made up for the test or reserved for tests.
    phones = [(i, f"+1 555 010 990{i}, fax +1 555 020 990{i}") for i in range(8)]
    cards = [(10 + i, f"pay by my card {number}, please") for i, number in enumerate((
        "4111 1111 1111 1111", "5555 5555 5555 4444", "4012 8888 8888 1881", "5105 1051 0510 5100", "6011 1111 1111 1117"))]
    new = [(20, "555-1234, fax 555-9999"), (21, "pay by my card 41 11 22, please")]
    rows = {row.doc_id: row.learnt for row in personal_data.personal_data(documents(*phones, *cards, *new)).collect()}
    spans = lambda found: sorted((s.start, personal_data.KINDS[s.kind], s.end) for s in found)
    assert spans(rows[20]) == [(0, "phone", 8), (14, "phone", 22)]
    assert spans(rows[21]) == [(15, "card", 23)]


def test_mix_meets_targets(documents):
    rng = random.Random(5)
    docs = [(i, "w " * rng.randrange(1, 40), rng.choice("aab") if i % 9 else None) for i in range(300)]
    rows = mixing.mix(documents(*docs, (900, None, "c"), (901, "", "c"))).collect()
    assert len(rows) == 302 and all(0 <= row.taken <= 3 * row.size for row in rows)
    assert abs(sum({row.source: row.target for row in rows}.values()) - sum(row.size for row in rows)) < 1e-6
    for source in {row.source for row in rows}:
        own = [row for row in rows if row.source == source]
        assert abs(sum(row.taken for row in own) - own[0].target) < 1
    assert mixing.mix(documents((1, "x")).limit(0)).count() == 0


def test_top_products_are_those_of_all_pairs(spark):
    rng = np.random.default_rng(6)
    points = np.concatenate([rng.normal(size=(300, 4)), np.repeat(rng.normal(size=(1, 4)), 200, axis=0)])
    rows = [(i, [float(x) for x in p], None) for i, p in enumerate(points)]
    rows += [(600, None, 1), (601, [1.0, None, 0.0, 0.0], 1), (602, [float("nan")] * 4, 1), (603, [float("inf")] * 4, 1)]
    found = vector_search.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<float>, size int"),
                                       F.col("vec_id") % 50 == 0).collect()
    whole = np.floor(256 * points.astype(np.float32).astype(float)).astype(int)
    expected = set()
    for query in range(0, 500, 50):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(500), -scores)) if i != query][:5]
        expected |= {(query, rank, int(i), int(scores[i])) for rank, i in enumerate(order, 1)}
    assert {tuple(row) for row in found} == expected


def test_toxic_examples_mark_texts_like_them(spark, documents):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    docs = [(i, " ".join([word() for _ in range(8)] + (["zzinsult"] if i % 4 == 0 else []))) for i in range(160)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(120)] + [(None, 1), (5, None)],
                                   "doc_id long, toxic int")
    table = documents(*docs, (500, None), (501, ""))
    scores = {row.doc_id: row.score for row in toxicity.score_documents(
        table, toxicity.build_index(toxicity.choose_examples(table, labels))).collect()}
    assert all((scores[i] > 0.7) == (i % 4 == 0) for i in range(160))
    assert scores[500] == scores[501] < 0.5


def test_url_rules_and_trust(spark):
    link = '<a href="http://{}/x">'.format
    pages = spark.createDataFrame([
        (1, "http://A.org/p?q", link("friend.net")), (2, "http://bad.example.com/de/1", None),
        (3, "http://spam.net/", link("bad.example.com")), (4, "http://friend.net/#x", None), (5, None, None),
        (6, "no scheme", ""), (7, "http://www.example.org/en/12", None), (8, "http://example.org", None)],
        "page_id long, url string, html string")
    rows = {row.page_id: (row.host, row.path, row.rule, row.verdict) for row in url_filter.judge_urls(pages).collect()}
    assert rows == {1: ("a.org", "/p", "org/", "allow"), 2: ("bad.example.com", "/de/1", "com/de/", "block"),
                    3: ("spam.net", "/", None, "block"), 4: ("friend.net", "/", None, "allow"),
                    5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
                    7: ("www.example.org", "/en/12", "example.org/en/1", "block"), 8: ("example.org", "", None, rows[8][3])}


def test_distrust_reaches_hosts_many_links_away(spark):
    hosts = [f"h{i}.net" for i in range(12)] + ["bad.com"]
    pages = [(i, f"http://{host}/de/", f'<a href="http://{after}/">') for i, (host, after) in
             enumerate(zip(hosts, [*hosts[1:], "nowhere.net"]))]
    rows = url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {row.verdict for row in rows} == {"block"}


def test_boilerplate_depletes_documents_but_copies_do_not(documents):
    own = lambda i, n: " ".join(f"w{i}x{k}" for k in range(n)).replace("0", "o").replace("1", "i").translate(
        str.maketrans("23456789", "abcdefgh"))
    notice = " ".join(f"notice{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(60))
    docs = [(i, f"{notice}\n{own(i, 61)} tail") for i in range(30)] + [(100 + i, own(999, 80)) for i in range(40)]
    rows = {row.doc_id: row for row in quality.judge(documents(*docs, (200, f"{notice}\nx"), (201, None))).collect()}
    assert all(rows[i].kept for i in range(30)) and all(rows[100 + i].kept for i in range(40))
    assert not rows[200].base_failed and not rows[200].kept
    assert rows[201].base_failed and rows[201].n_words == 0


def test_kept_texts_lose_their_boilerplate(documents):
    rng = random.Random(11)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))
    own = {i: prose(60) for i in range(30)}
    table = documents(*((i, f"Home | News\n\n{text}") for i, text in own.items()), (None, "HOME |  news\n" + own[3]))
    kept = quality.without_junk(table)
    assert kept.columns == table.columns
    assert {(row.doc_id, row.text) for row in kept.collect()} == {(i, f"\n{text}") for i, text in own.items()} | {
        (None, own[3])}


def test_every_line_of_a_shared_template_is_boilerplate(documents):
    rng = random.Random(9)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))
    template = [prose(n) for n in (40, 25, 20)]   # the notice, the menu and the footer of made-up pages
    rows = quality.judge(documents(*((i, "\n".join([*template, prose(12)])) for i in range(60)))).collect()
    assert not any(row.base_failed or row.kept for row in rows)


def test_boilerplate_does_not_depend_on_the_size_of_the_host(documents):
    rng = random.Random(10)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))
    notice = prose(70)
    pages = [(i, f"{notice}\n{prose(12)}") for i in range(25)]
    rows = quality.judge(documents(*pages, *((100 + i, prose(5)) for i in range(3000)))).where("doc_id < 100").collect()
    assert len(rows) == 25 and not any(row.base_failed or row.kept for row in rows)


def test_pages_around_one_long_notice_are_rejected_but_edited_copies_are_not(documents):
    rng = random.Random(12)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))
    notice, article = prose(800), [prose(200).split() for _ in range(8)]

    def edited():
        lines = [list(line) for line in article]
        rng.choice(lines)[rng.randrange(200)] = prose(1)
        return "\n".join(map(" ".join, lines))

    table = documents(*((i, f"{notice}\n{prose(12)}") for i in range(120)), *((1000 + i, edited()) for i in range(120)),
                      *((2000 + i, f"{prose(300)}") for i in range(5)))
    rows = quality.judge(table).collect()
    assert {row.doc_id for row in rows if row.kept} == {*range(1000, 1120), *range(2000, 2005)}


def test_counts_match_their_definition(documents):
    rng = random.Random(13)
    texts = ["", " \t\n", "a", "a b c a b c", "é#é |x|\n\nq\nq\n q\n", *(
        "".join(rng.choices(["a", "b ", " ", "\n", "é", "#", "<", "\u00a0", "日"], k=rng.randrange(200))) for _ in range(60))]

    def counts(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(3)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated))

    rows = quality.judge(documents(*enumerate(texts))).collect()
    assert {row.doc_id: (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
            for row in rows} == {i: counts(text) for i, text in enumerate(texts)}
    assert quality.judge(documents((1, "x")).limit(0)).count() == 0


def test_equal_vectors_of_any_size_are_searched():
    rng = np.random.default_rng(14)
    for size in (0, 1, 2_000_000_011):
        data = np.vstack([np.repeat([[size, size // 3, -size // 7]], 700, axis=0), rng.integers(-9, 9, (40, 3))]).astype(float)
        ids = rng.permutation(len(data))
        found = vector_search.search(data[:3], ids[:3], data, ids, np.full(3, -np.inf))
        scores = data.astype(np.int64) @ data[:3].astype(np.int64).T
        for query in range(3):
            best = sorted((-int(scores[i, query]), int(ids[i])) for i in range(len(data)) if i != query)[:5]
            assert sorted((-score, int(ids[row])) for at, row, score in found if at == query) == best


def test_tree_over_equal_vectors_ends_where_their_mean_is_rounded():
    def leaves(ball):
        return [row for child in ball.children for row in leaves(child)] if ball.children else list(ball.rows)

    points = np.full((700, 3), 123_456_789_012_345_677.0 / 3)
    assert np.ptp(points) == 0 < np.abs(points - points.mean(axis=0)).max()
    assert sorted(leaves(vector_search.cover_tree(points, np.arange(700)))) == list(range(700))
