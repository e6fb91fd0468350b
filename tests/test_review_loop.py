"""Decisions and matches that one run leaves for the next."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from invrecon.operators import merge
from invrecon.plans import ap_jobs, controller_jobs
from invrecon.sinks.review import SheetExistsError
from invrecon.sources import controller as ctl_source
from invrecon.sources.tables import read_table


def test_edited_sheets_decide_the_import(spark, small_dir, tmp_path):
    sheets = str(tmp_path / "review")
    controller_jobs.propose_controller_import(spark, small_dir, sheets)
    with pytest.raises(SheetExistsError):
        controller_jobs.propose_controller_import(spark, small_dir, sheets)

    model = read_table(spark, small_dir, "device_types").agg(F.min("id")).first()[0]
    place = read_table(spark, small_dir, "site_locations").agg(F.min("id")).first()[0]
    for part in Path(sheets).glob("*/part-*"):
        text = part.read_text()
        text = text.replace(": CHANGE_ME", f": {model}")
        part.write_text(re.sub(r": locationId$", f": {place}", text, flags=re.M))
        part.with_name(f".{part.name}.crc").unlink()   # the checksum of the text before the edit

    got = controller_jobs.apply_controller_import(spark, small_dir, sheets).collect()
    assert len(got) == ctl_source.switch_records(read_table(spark, small_dir, "controller_replies")).count()
    assert "needs_review" not in {r.outcome for r in got}
    assert {(r.device_type_id, r.location_id) for r in got if r.outcome == "created"} == {(model, place)}


@pytest.mark.parametrize("feed", ["csv", "ap"])
def test_accepted_matches_are_stored_once(spark, small_dir, tmp_path, feed):
    store = str(tmp_path / "store")
    first = {r.label: r for r in ap_jobs.resolve_models(spark, small_dir, feed, store).collect()}
    accepted = {label for label, r in first.items() if r.state in ("auto", "chosen")}
    entries = spark.read.parquet(store).count()
    assert accepted and entries == len(accepted)

    second = {r.label: r for r in ap_jobs.resolve_models(spark, small_dir, feed, store).collect()}
    assert {second[label].state for label in accepted} == {"stored"}
    assert {k: r.device_type_id for k, r in second.items()} == {k: r.device_type_id for k, r in first.items()}
    assert spark.read.parquet(store).count() == entries


def test_new_roles_get_slugs_of_their_own(spark):
    roles = spark.createDataFrame([(1, "Access", "access")], "id long, name string, slug string")
    names = spark.createDataFrame([("ACCESS",), ("Core",), ("CORE",), ("--",), ("Access",), (None,)], "role string")
    rows = merge.role_rows(merge.ensure_roles(names, roles), roles).collect()
    slugs = {r.name: r.slug for r in rows}
    assert set(slugs) == {"ACCESS", "Core", "CORE", "--"}
    assert len({"access", "", *slugs.values()}) == 6
    assert slugs["CORE"] == "core"


def test_marked_types_without_a_model_are_created_under_their_label(spark):
    from invrecon.plans import controller_import
    # Made-up records and decisions: one marked label comes without a type.
    recs = spark.createDataFrame([("X-1", None, 1), ("X-2", "Big switch", 2)], "platformId string, type string, n int") \
        .select("platformId", "type", *(F.col("n").alias(c) for c in controller_import.RECORD_ORDER))
    marked = spark.createDataFrame([("model_by_id", x, "99999", 1) for x in ("X-1", "X-2")],
                                   "sheet string, key string, value string, decided_at int")
    known = spark.createDataFrame([(5, "Other", "Big switch", "big-switch")],
                                  "id long, manufacturer string, model string, slug string")
    types = controller_import.type_decisions(recs, marked, known)
    new = controller_import.new_device_types(types, known).collect()
    assert {(r.part_number, r.model, r.slug) for r in new} == {("X-1", "X-1", "x-1"), ("X-2", "Big switch", "big-switch")}
    assert {r.device_type_id for r in types.collect()} == {r.id for r in new}
