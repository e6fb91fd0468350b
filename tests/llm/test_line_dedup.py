"""Line dedup against a comparison of all pairs of lines."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from invrecon.llm.line_dedup import MIN_CHARS, duplicate_lines, within_one_edit, without_duplicate_lines


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng: random.Random, line: str, edits: int) -> str:
    for _ in range(edits):
        at = rng.randrange(len(line))
        line = rng.choice([line[:at] + line[at + 1:], line[:at] + rng.choice("abé") + line[at:],
                           line[:at] + rng.choice("abé") + line[at + 1:]])
    return line


def test_banded_distance_agrees_with_the_full_matrix(spark):
    rng = random.Random(1)
    pairs = [("", ""), ("", "a"), ("a", ""), ("ab", "ba"), ("a", "b"), ("", "ab")]
    for _ in range(400):
        a = "".join(rng.choices("ab", k=rng.randrange(1, 9)))
        pairs.append((a, edited(rng, a, rng.randrange(3)) if len(a) > 2 else a))
    rows = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", within_one_edit(F.col("a"), F.col("b")).alias("near")).collect()
    assert all(row.near == (distance(row.a, row.b) <= 1) for row in rows)


def test_repeats_are_those_of_all_pairs(spark, documents):
    rng = random.Random(2)
    seeds = ["".join(rng.choices("abcdefgh ", k=n)) for n in (19, 20, 21, 22, 30, 41)]
    docs = [(i, "\n".join(edited(rng, rng.choice(seeds), rng.randrange(4)) for _ in range(rng.randrange(1, 6))))
            for i in range(60)]
    family = "order 0000 was sent to you today"
    docs += [(100 + i, family.replace("0000", f"{rng.randrange(10000):04}")) for i in range(80)]
    docs += [(300, None), (301, ""), (302, seeds[4]), (302, seeds[4]), (None, seeds[5] + "\nno one else has this line")]
    lines = sorted({((i is not None, i or 0), at, line) for i, text in docs for at, line in
                    enumerate((text or "").split("\n")) if len(line) >= MIN_CHARS})
    expected = {(owner[1] if owner[0] else None, at) for n, (owner, at, line) in enumerate(lines)
                if any(abs(len(line) - len(other)) < 2 and distance(line, other) <= 1 for _, _, other in lines[:n])}
    found = {(row.doc_id, at) for row in duplicate_lines(documents(*docs)).collect() for at in row.lines}
    assert found == expected


def test_texts_lose_only_repeats(documents):
    line = "the same sentence stands in both texts"
    docs = documents((1, f"{line}\nshort"), (2, f"own words, nobody else has them\n{line}\nshort"), (3, line), (4, None))
    kept = without_duplicate_lines(docs)
    assert kept.columns == docs.columns
    assert {row.doc_id: row.text for row in kept.collect()} == {
        1: f"{line}\nshort", 2: "own words, nobody else has them\nshort", 3: "", 4: None}
    assert without_duplicate_lines(docs.limit(0)).count() == 0
