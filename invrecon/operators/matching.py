"""Matching free-text model labels to catalog device types.

Three ways to find a label's type, cheapest first:

* the match store (an equi-join on the label),
* containment, "one string contains the other" (an automaton of all strings of
  one side reads each string of the other side once, and the reverse),
* fuzzy ranking (every label scored against every catalog type), which only
  feeds review sheets and people's rank choices.

Labels and catalog are cut into blocks, and every pair of blocks is scored on
its own, so that neither side has to fit into one task. Types that share a
catalog value share its scores, so each value is scored once in a block. The
best of all blocks are merged per label. Where every pair needs its rank,
nothing is sorted across blocks: scores are whole numbers, and how many types of
which score the other blocks hold says where a block's own come in.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.window import Window

from invrecon.functions.score import score_matrix, score_places
from invrecon.functions.text import series
from invrecon.session import materialize, ship_package

BLOCK_TYPES = 32_000    # catalog rows in a block, on average
BLOCK_LABELS = 1_024    # labels in a block, on average
FEW_LABELS = 256        # labels in a block where larger ones would leave tasks idle
SORTED_PAIRS = 1 << 20  # pairs of labels and types that are sorted at once
AUTOMATON_STRINGS = 50_000   # labels or catalog values in one search for contained strings, on average

CANDIDATE_SCHEMA = "label string, device_type_id long, score int, model string, target string"


def label_counts(rows: DataFrame, column: str) -> DataFrame:
    """Distinct non-null labels of ``column`` with the number of rows carrying each."""
    return (rows.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("label"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


def catalog_targets(device_types: DataFrame, target: str) -> DataFrame:
    """``(id, model, target)`` of the catalog, ``target`` being part_number or model."""
    return device_types.select("id", "model", F.col(target).alias("target"))


# --------------------------------------------------------------------------- ranking

def _values(types: pd.DataFrame) -> tuple[list, np.ndarray]:
    """The distinct ``target`` values of ``types``, and the place of each row's own among them."""
    own, values = pd.factorize(types["target"], use_na_sentinel=False)
    return [None if pd.isna(value) else value for value in values], own


def _best_of_block(labels: list, types: pd.DataFrame, k: int, score) -> pd.DataFrame:
    """Every label's ``k`` best of the ``types`` in one block, by score, model and id.

    ``score(labels, values)`` gives a matrix; what it scores below 0 is no candidate.
    """
    types = types.sort_values(["model", "id"], na_position="first")
    values, own = _values(types)
    scores = score(labels, values)
    # The types of a label's k best values hold its k best types.
    least = np.partition(scores, len(values) - k, axis=1)[:, -k:].min(axis=1) if k < len(values) else np.full(len(labels), -1)
    asked, value = np.nonzero(scores >= np.maximum(least, 0)[:, None])
    rows = np.argsort(own, kind="stable")
    sizes = np.bincount(own, minlength=len(values))
    starts, n = (np.cumsum(sizes) - sizes)[value], sizes[value]
    place = rows[np.repeat(starts - (np.cumsum(n) - n), n) + np.arange(n.sum())]
    asked, score_of = np.repeat(asked, n), np.repeat(scores[asked, value], n)
    order = np.lexsort((place, -score_of.astype(np.int32), asked))
    asked, place, score_of = asked[order], place[order], score_of[order]
    first = np.arange(len(asked)) - np.searchsorted(asked, asked) < k
    asked, types = asked[first], types.iloc[place[first]]
    return pd.DataFrame({"label": np.array(labels, dtype=object)[asked], "device_type_id": types["id"].to_numpy(),
                         "score": score_of[first].astype(np.int32), "model": types["model"].to_numpy(),
                         "target": types["target"].to_numpy()})


def _of_block_pairs(labels: DataFrame, types: DataFrame, type_blocks: int, most: int = 1) -> PandasCogroupedOps:
    """Every block of labels together with every ``_type_block`` of types, or each row of ``labels`` with its own one.

    With ``most``, a block may have that many times as many labels, as few rows come out of it.
    """
    spark = labels.sparkSession
    ship_package(spark)
    labels = materialize(labels.where(F.col("label").isNotNull()))
    own = "_type_block" in labels.columns
    count, tasks = labels.count() / (type_blocks if own else 1), int(spark.conf.get("spark.sql.shuffle.partitions"))
    label_blocks = max(1, math.ceil(count / BLOCK_LABELS / most), min(math.ceil(tasks / type_blocks), math.ceil(count / FEW_LABELS)))
    # Scoring costs far more than the rows weigh. A fixed number of partitions keeps adaptive execution from
    # merging the blocks into few tasks.
    tasks = max(tasks, label_blocks * type_blocks)
    pair = ["_label_block", "_type_block"]
    # Labels that are close in the alphabet have many windows in common, which are scored once in a block.
    asked = (labels.repartitionByRange(label_blocks, "label").withColumn(pair[0], F.spark_partition_id())
             .withColumn(pair[1], F.col(pair[1]) if own else _every(type_blocks)).repartition(tasks, *pair))
    held = types.withColumn(pair[0], _every(label_blocks)).repartition(tasks, *pair)
    return asked.groupBy(*pair).cogroup(held.groupBy(*pair))


def _every(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def _type_blocks(catalog: DataFrame) -> int:
    return max(1, math.ceil(catalog.count() / BLOCK_TYPES))


def _in_ranges(catalog: DataFrame, *order: str) -> tuple[DataFrame, int]:
    """The catalog with a ``_type_block`` for each range of ``order``, and the number of ranges."""
    blocks = _type_blocks(catalog)
    # Written once, as another run could put the ranges' ends elsewhere.
    return materialize(catalog.select("id", "model", "target").repartitionByRange(blocks, *order)
                       .withColumn("_type_block", F.spark_partition_id())), blocks


def _by_score(asked: pa.Table, held: pa.Table, equal_first: bool = False) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """``label``, ``score`` and ``ids`` of each label's types with one score, best first, and by model and id among them.

    With each table come the place in ``asked`` of every row's label, and how many of that label's types are before the row.
    With ``equal_first``, types that equal the label are a row of their own, with score 101.
    """
    labels, types = asked["label"], held.to_pandas().sort_values(["model", "id"], na_position="first")
    names, ids = labels.to_pylist(), types["id"].to_numpy()
    values, own = _values(types)
    lack = 101 - score_matrix(names, values)
    if equal_first:
        place = {value: at for at, value in enumerate(values) if value}
        equal = [(at, place[name]) for at, name in enumerate(names) if name in place]
        lack[tuple(np.array(equal, dtype=np.int64).reshape(-1, 2).T)] = 0
    rows = max(1, SORTED_PAIRS // len(types))
    for first in range(0, len(names), rows):
        part = lack[first:first + rows].take(own, axis=1)
        # A stable sort of small whole numbers takes linear time, and leaves equal scores in the order of model, then id.
        order = np.argsort(part, axis=1, kind="stable")
        n = np.stack([np.bincount(row, minlength=102) for row in part])
        label, lacks = np.nonzero(n)
        ends = np.cumsum(n[label, lacks])
        before = (np.cumsum(n, axis=1) - n)[label, lacks]
        yield pa.table({"label": labels.take(pa.array(first + label)), "score": (101 - lacks).astype(np.int32),
                        "ids": pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), ids.take(order).ravel())}), first + label, before


def score_candidates(labels: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every label scored against every catalog type: label, device_type_id, score, contains, is_equal.

    ``labels`` has a ``label`` column of distinct labels; ``catalog`` is
    ``(id, model, target)``.
    """
    def score_block(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not len(asked) or not len(held):
            return pa.schema(fields).empty_table()
        return pa.concat_tables(runs for runs, _, _ in _by_score(asked, held, equal_first=True))

    fields = [("label", pa.string()), ("score", pa.int32()), ("ids", pa.list_(pa.int64()))]
    runs = _of_block_pairs(labels.select("label"), *_in_ranges(catalog, "target", "id")).applyInArrow(
        score_block, "label string, score int, ids array<long>")
    return runs.select("label", F.least("score", F.lit(100)).alias("score"), (F.col("score") >= 100).alias("contains"),
                       (F.col("score") > 100).alias("is_equal"), "ids").select(
        "label", F.explode("ids").alias("device_type_id"), "score", "contains", "is_equal")


def rank_all_candidates(labels: DataFrame, catalog: DataFrame) -> DataFrame:
    """``label``, ``device_type_id``, ``score`` and ``rank``, by score, model, id, of every label with every type.

    The catalog is cut into ranges of (model, id), so that of equal scores all
    in an earlier range come first. With several ranges, a first pass only counts
    each label's types per score and range. Those counts say at which rank a
    range's types of one score begin, and a second pass numbers them from there.
    """
    ranges, blocks = _in_ranges(catalog, "model", "id")
    labels = materialize(labels.select("label").where(F.col("label").isNotNull()))

    def count(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"label": [], "range": [], "score": [], "n": []})
        values, own = _values(held)
        scores = score_matrix(asked["label"].tolist(), values)
        cells = scores + 101 * np.arange(len(asked))[:, None]
        n = np.bincount(cells.ravel(), np.tile(np.bincount(own, minlength=len(values)), len(asked)), 101 * len(asked))
        at = np.flatnonzero(n)
        return pd.DataFrame({"label": asked["label"].to_numpy()[at // 101], "range": int(held["_type_block"].iloc[0]),
                             "score": at % 101, "n": n[at].astype(np.int64)})

    def number(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not len(asked) or not len(held):
            return pa.schema(fields).empty_table()
        if blocks == 1:
            return pa.concat_tables(runs.append_column("before", pa.array(before)) for runs, _, before in _by_score(asked, held))
        begin = np.zeros((len(asked), 101), dtype=np.int64)
        places = asked["before"].combine_chunks()
        of_label = np.repeat(np.arange(len(asked)), places.value_lengths().to_numpy())
        begin[of_label, places.flatten().field("score").to_numpy()] = places.flatten().field("before").to_numpy()
        return pa.concat_tables(runs.append_column("before", pa.array(begin[row, runs["score"].to_numpy()]))
                                for runs, row, _ in _by_score(asked, held))

    places = labels
    if blocks > 1:
        counts = _of_block_pairs(labels, ranges, blocks).applyInPandas(count, "label string, range int, score int, n long")
        better = Window.partitionBy("label").orderBy(F.desc("score"), "range").rowsBetween(Window.unboundedPreceding, -1)
        places = counts.withColumn("before", F.coalesce(F.sum("n").over(better), F.lit(0))).groupBy("label", F.col("range").alias("_type_block")).agg(
            F.collect_list(F.struct("score", "before")).alias("before"))
    fields = [("label", pa.string()), ("score", pa.int32()), ("ids", pa.list_(pa.int64())), ("before", pa.int64())]
    runs = _of_block_pairs(places, ranges, blocks).applyInArrow(number, "label string, score int, ids array<long>, before long")
    return runs.select("label", "score", "before", F.posexplode("ids").alias("at", "device_type_id")).select(
        "label", "device_type_id", "score", (F.col("before") + F.col("at") + 1).cast("int").alias("rank"))


def _first_types(catalog: DataFrame, k: int) -> DataFrame:
    """The first ``k`` types of each value by model and id; no other type can be among a label's ``k`` best."""
    first = Window.partitionBy("target").orderBy("model", "id")
    return catalog.select("id", "model", "target", F.row_number().over(first).alias("_n")).where(F.col("_n") <= k).drop("_n")


def _best(labels: DataFrame, catalog: DataFrame, k: int, score) -> DataFrame:
    """The ``k`` best types per label with ``rank``, by score, model, id; ``score`` as for :func:`_best_of_block`."""
    def best_of_block(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            text, number = np.array([], dtype=object), np.array([], dtype=np.int64)
            return pd.DataFrame({"label": text, "device_type_id": number, "score": number, "model": text, "target": text})
        return _best_of_block(asked["label"].tolist(), held, k, score)

    types = materialize(_first_types(catalog, k))
    blocks = _type_blocks(types)
    types = types.withColumn("_type_block", F.pmod(F.xxhash64("target"), F.lit(blocks)).cast("int"))
    found = _of_block_pairs(labels.select("label"), types, blocks, 4).applyInPandas(best_of_block, CANDIDATE_SCHEMA)
    best_first = Window.partitionBy("label").orderBy(F.desc("score"), "model", "device_type_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def rank_candidates(labels: DataFrame, catalog: DataFrame, k: int) -> DataFrame:
    """The ``k`` best types per label, as :data:`CANDIDATE_SCHEMA` with ``rank``, by score, model, id."""
    return _best(labels, catalog, k, score_matrix)


def best_candidates(ranked: DataFrame) -> DataFrame:
    """Rank-1 candidate per label, with how many types score 100 and a sure flag."""
    perfect = ranked.groupBy("label").agg(F.count_if(F.col("score") == 100).alias("n_perfect"))
    best = ranked.where(F.col("rank") == 1)
    return (best.join(perfect, "label")
            .select("label", "device_type_id", "score", "n_perfect",
                    (F.col("score") == 100).alias("sure")))


def best_candidates_top1(labels: DataFrame, catalog: DataFrame) -> DataFrame:
    """Best candidate per label without materialising every pair.

    Ranks only the first candidate, and counts perfect scores with the
    containment join (a score of 100 means containment).
    """
    top = rank_candidates(labels, catalog, k=1)
    perfect = _contained_values(labels, catalog).groupBy("label").agg(F.sum("n_types").alias("n_perfect"))
    return (top.join(perfect, "label", "left")
            .select("label", "device_type_id", "score",
                    F.coalesce("n_perfect", F.lit(0)).cast("bigint").alias("n_perfect"),
                    (F.col("score") == 100).alias("sure")))


# ----------------------------------------------------------------------- containment

def _contained(inner: list[str], outer: list[str]) -> tuple[list[int], list[int]]:
    """Places ``(i, j)`` where ``outer[j]`` contains ``inner[i]``: an automaton of ``inner`` reads each ``outer`` once."""
    import ahocorasick

    places: dict[str, list[int]] = {}
    for i, text in enumerate(inner):
        places.setdefault(text, []).append(i)
    automaton = ahocorasick.Automaton()
    for text, own in places.items():
        automaton.add_word(text, own)
    automaton.make_automaton()
    found: tuple[list[int], list[int]] = [], []
    for j, text in enumerate(outer):
        for own in {id(own): own for _, own in automaton.iter(text)}.values():
            found[0].extend(own)
            found[1].extend([j] * len(own))
    return found


def containment_pairs(labels: DataFrame, catalog: DataFrame) -> DataFrame:
    """(label, device_type_id, model, target) where one non-empty string contains the other.

    Case-sensitive. Labels and catalog are cut into blocks of bounded size; for
    each pair of blocks, all labels are looked for in all values at once, and
    the reverse. The time is that of reading the strings, however long they are.
    """
    spark = labels.sparkSession
    lab = materialize(labels.select("label").where(F.length("label") > 0))
    cat = catalog.where(F.length("target") > 0).select(F.col("id").alias("device_type_id"), "model", "target")
    label_blocks, type_blocks = (max(1, math.ceil(side.count() / AUTOMATON_STRINGS)) for side in (lab, cat))
    pair = ["_label_block", "_type_block"]

    def of_blocks(lab: pd.DataFrame, cat: pd.DataFrame) -> pd.DataFrame:
        names, values = lab["label"].tolist(), cat["target"].tolist()
        if not names or not values:
            return pd.DataFrame({name: [] for name in ("label", "device_type_id", "model", "target")})
        in_value, in_label = _contained(names, values), _contained(values, names)
        at = pd.DataFrame({"label": in_value[0] + in_label[1], "type": in_value[1] + in_label[0]}).drop_duplicates()
        types = cat.iloc[at["type"]]
        return pd.DataFrame({"label": lab["label"].to_numpy()[at["label"]], "device_type_id": types["device_type_id"].to_numpy(),
                             "model": types["model"].to_numpy(), "target": types["target"].to_numpy()})

    asked = lab.withColumn(pair[0], F.pmod(F.xxhash64("label"), F.lit(label_blocks)).cast("int")).withColumn(
        pair[1], _every(type_blocks))
    held = cat.withColumn(pair[1], F.pmod(F.xxhash64("device_type_id"), F.lit(type_blocks)).cast("int")).withColumn(
        pair[0], _every(label_blocks))
    ship_package(spark)
    return asked.groupBy(*pair).cogroup(held.groupBy(*pair)).applyInPandas(
        of_blocks, "label string, device_type_id long, model string, target string")


def _contained_values(labels: DataFrame, catalog: DataFrame) -> DataFrame:
    """:func:`containment_pairs` of each value's first type by model and id, with ``n_types``, how many types have the value."""
    values = materialize(catalog.groupBy("target").agg(
        F.min_by(F.struct("id", "model"), F.struct("model", "id")).alias("_f"), F.count(F.lit(1)).alias("n_types")))
    return containment_pairs(labels, values.select("_f.id", "_f.model", "target")).join(values.select("target", "n_types"), "target")


def auto_match(labels: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per label with a containment candidate: the first by model, then id.

    Columns: label, device_type_id, target, n_perfect, is_equal.
    """
    first = F.min_by(F.struct("device_type_id", "target"), F.struct("model", "device_type_id"))
    return (_contained_values(labels, catalog).groupBy("label").agg(first.alias("_f"), F.sum("n_types").alias("n_perfect"))
            .select("label", "_f.device_type_id", "_f.target", "n_perfect",
                    (F.col("_f.target") == F.col("label")).alias("is_equal")))


# --------------------------------------------------------------------------- series

def series_candidates(labels: DataFrame, device_types: DataFrame) -> DataFrame:
    """(label, series, device_type_id, model) for types whose model contains the label's series.

    Every four-digit run of each model is extracted once (overlapping runs
    included), so the search is an equi-join on the series.
    """
    lab = labels.select("label", series("label").alias("series")).where(F.col("series").isNotNull())
    runs = device_types.select(
        F.col("id").alias("device_type_id"), "model",
        F.explode(F.array_distinct(F.regexp_extract_all("model", F.lit(r"(?=([0-9]{4}))"), 1)))
        .alias("series"))
    return lab.join(runs, "series").select("label", "series", "device_type_id", "model")


# ------------------------------------------------------------------ review choices

def apply_rank_choices(choices: DataFrame, ranked: DataFrame, max_rank: int) -> DataFrame:
    """Turn rank choices into matches.

    ``choices``: (label, value, value_id); ``ranked``: candidates with rank.
    A whole number 1..max_rank picks that candidate ('mapped', or 'pending'
    when the label has fewer candidates); 99 is 'create'; anything else
    'pending'.
    """
    r = F.col("value_id")
    picked = ranked.select("label", F.col("rank").cast("bigint").alias("_rank"),
                           F.col("device_type_id").alias("_picked"))
    joined = choices.join(picked, (choices["label"] == picked["label"]) & (r == F.col("_rank")),
                          "left").drop(picked["label"])
    state = (F.when(r.between(1, max_rank) & F.col("_picked").isNotNull(), "mapped")
             .when(r == 99, "create").otherwise("pending"))
    return joined.select("label", F.col("value").alias("choice"), state.alias("state"),
                         F.when(state == "mapped", F.col("_picked")).alias("device_type_id"))


# ------------------------------------------------------------------ blocked search

def _grams(text: str, n: int) -> set[str]:
    """Distinct character n-grams of a string (the whole string when shorter than n)."""
    return {text[i:i + n] for i in range(max(1, len(text) - n + 1))}


def _score_sharing(labels: list[str], values: list[str], n: int) -> np.ndarray:
    """Scores of the labels with those values that share an n-gram or contain one another; -1 for the others."""
    holders: dict[str, list[int]] = {}
    for j, value in enumerate(values):
        for gram in _grams(value, n):
            holders.setdefault(gram, []).append(j)
    places = {gram: np.array(js) for gram, js in holders.items()}
    share = np.zeros((len(labels), len(values)), dtype=bool)
    for i, label in enumerate(labels):
        for gram in _grams(label, n) & places.keys():
            share[i, places[gram]] = True
    share[_contained(labels, values)] = True
    j, i = _contained(values, labels)
    share[i, j] = True
    asked, value = np.nonzero(share)
    scores = np.full(share.shape, -1, dtype=np.int16)
    scores[asked, value] = score_places(labels, values, asked, value)
    return scores


def blocked_candidates(labels: DataFrame, catalog: DataFrame, k: int = 10, n: int = 3) -> DataFrame:
    """Approximate top-k per label, scoring only types that share a character n-gram or contain one another.

    Lists of the values that hold an n-gram give a label's candidates, each
    value once however many n-grams it shares and types it belongs to.
    Contained values, which score 100, are found at any length. Other types that
    share no n-gram with the label are never candidates, which is where the
    result may differ from the exhaustive ranking.
    """
    return _best(labels.where(F.length("label") > 0), catalog.where(F.length("target") > 0), k,
                 lambda asked, values: _score_sharing(asked, values, n)).select("label", "rank", "device_type_id", "score")
