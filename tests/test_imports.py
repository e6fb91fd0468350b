"""End-to-end properties of the imports."""

from __future__ import annotations

import sys
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from invrecon.plans import ap_jobs, controller_jobs, reports, sheet_import, sheet_jobs
from invrecon.sources import ap as ap_source
from invrecon.sources import catalog as catalog_source
from invrecon.sources.tables import read_table
from invrecon.streaming import controller_latest

OUTCOMES = {"skipped_unnamed", "rejected", "needs_review", "skipped_existing",
            "skipped_duplicate", "created"}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_every_sheet_line_gets_one_outcome(spark, request, which):
    root = request.getfixturevalue(which)
    out = sheet_jobs.inventory_outcome_by_site(spark, root).collect()
    assert {r.outcome for r in out} <= OUTCOMES
    assert sum(r.n for r in out) == read_table(spark, root, "inventory_sheet").count()


def test_outcomes_do_not_depend_on_partitioning(spark, small_dir):
    results = []
    for parts in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        results.append(Counter(tuple(r) for r in sheet_jobs.inventory_outcome_by_site(spark, small_dir).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_rerun_creates_nothing(spark, small_dir):
    first = Counter({r.outcome: r.n for r in sheet_jobs.inventory_outcome_by_site(spark, small_dir)
                     .groupBy("outcome").agg(F.sum("n").alias("n")).collect()})
    second = {r.outcome: r.n for r in sheet_jobs.rerun_inventory_import(spark, small_dir).collect()}
    assert "created" not in second
    # Lines created the first time, and their later copies, now find their device.
    moved = first["skipped_existing"] + first["created"] + first.get("skipped_duplicate", 0)
    assert second.get("skipped_existing", 0) + second.get("skipped_duplicate", 0) == moved
    assert second.get("skipped_existing", 0) >= first["skipped_existing"] + first["created"]
    for outcome in ("skipped_unnamed", "rejected", "needs_review"):
        assert second.get(outcome, 0) == first.get(outcome, 0)


def test_published_version_has_no_new_dangling_keys(spark, small_dir):
    from invrecon.session import fresh_dir
    catalog = catalog_source.load(spark, small_dir)
    before = {tuple(r) for r in reports.integrity_failures(catalog).collect()}
    path, _ = sheet_import.execute(spark, catalog, read_table(spark, small_dir, "inventory_sheet"),
                                   read_table(spark, small_dir, "model_mappings"),
                                   fresh_dir(spark, "test-versions"))
    after = reports.integrity_failures(catalog_source.load_version(spark, path)).collect()
    # Only stored matches that point at a retired type may leave a dangling type id.
    new = [r for r in after if tuple(r) not in before]
    assert all(r.check == "device_type_id" for r in new)


def test_controller_outcomes_cover_every_switch_record(spark, small_dir):
    out = controller_jobs.controller_outcome_by_site(spark, small_dir).collect()
    n = controller_jobs.filter_switch_family(spark, small_dir).count()
    assert sum(r.n for r in out) == n
    assert {r.outcome for r in out} <= OUTCOMES


def test_controller_stream_keeps_latest(spark, small_dir):
    got = {r.hostname: (r.fetched_at, r.n_replies)
           for r in controller_latest.stream_controller_latest(spark, small_dir).collect()}
    from invrecon.sources import controller as ctl
    recs = ctl.records(read_table(spark, small_dir, "controller_replies")).where("hostname is not null")
    want = {r.hostname: (r.f, r.n) for r in recs.groupBy("hostname").agg(
        F.max("fetched_at").alias("f"), F.count_distinct("reply_id").alias("n")).collect()}
    assert got == want


def test_sheet_csv_round_trip(spark, odd_dir, tmp_path):
    from invrecon.plans.reports import ingest_sheet_csv
    from invrecon.sources import sheet as sheet_source
    raw = read_table(spark, odd_dir, "inventory_sheet")
    path = str(tmp_path / "landed")
    sheet_source.write_sheet_csv(raw, path)
    back = ingest_sheet_csv(spark, path).drop("source_file", "line_no")
    want = sheet_source.ingest(raw).drop("source_file", "line_no")
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in want.collect())


def test_sheet_csv_columns_are_matched_by_name(spark, tmp_path):
    from invrecon.sources import sheet as sheet_source
    (tmp_path / "a.csv").write_text("Name,Site\nsw1,North\n")
    (tmp_path / "b.csv").write_text("Site,SerialNumber,Name\nSouth,007,sw2\n")
    lines = sheet_source.read_sheet_csv(spark, str(tmp_path)).collect()
    assert sorted((r.Name, r.Site, r.SerialNumber, r.line_no) for r in lines) == [
        ("sw1", "North", None, 1), ("sw2", "South", "007", 1)]


def test_access_point_import_creates_only_sites_it_needs(spark, small_dir):
    from invrecon.plans import ap_jobs
    _, run = ap_jobs._plan(spark, small_dir)
    needed = {r[0] for r in run.records.select("wlc_site").distinct().collect()} | {
        r.parent_site for r in run.tags.where("state = 'create'").collect()}
    assert {r.name for r in run.new_sites.collect()} <= needed


# Elements made up for the test.
@pytest.mark.parametrize("xml, texts", [
    ("<a><b>1</b><c>2</c><b>3</b></a>", {"b": "1", "c": "2"}),
    ("<a><x:b k='>' l=\"/\">1</x:b><:c > 2 </:c></a>", {"b": "1", "c": " 2 "}),
    ("<a><b/>1<c />2<d k='1'/>3<e>4<f></f></e></a>", {}),
    ("<a><b>1 &amp; 2</b><c><![CDATA[<d>3</d>]]></c><!--<e>4</e>--></a>", {"b": "1 & 2", "c": "<d>3</d>"}),
    ("<a><b>1\r\n2</b></a>", {"b": "1\n2"}),
    ("<a><b>1</a></b>", None), ("<a>1</a><b>2</b>", None), ("", None), (None, None),
])
def test_leaf_texts(xml, texts):
    assert ap_source.leaf_texts(xml) == texts


def test_plain_elements_are_read_without_a_call_for_each_tag():
    def calls(leaves: int) -> int:
        xml, seen = f"<a>{''.join(f'<b{i}>1</b{i}>' for i in range(leaves))}</a>", []
        sys.setprofile(lambda frame, event, _: seen.append(frame) if event == "call" else None)
        try:
            assert len(ap_source.leaf_texts(xml)) == leaves
        finally:
            sys.setprofile(None)
        return len(seen)

    assert calls(500) == calls(5)


def test_malformed_xml_is_quarantined(spark):
    from invrecon.sources import ap as ap_source
    # Made-up controller elements for the test; the second is cut short on purpose.
    rows = [(1, "w", "S", 0, "<capwap-data><name>A &amp; B</name></capwap-data>"),
            (1, "w", "S", 1, "<capwap-data><name>B</name><oops></capwap-data>")]
    df = spark.createDataFrame(rows, "reply_id long, wlc string, wlc_site string, seq int, xml string") \
        .withColumn("polled_at", F.current_timestamp()).withColumn("landed_at", F.current_timestamp())
    assert [r.ap_name for r in ap_source.records(df).collect()] == ["A & B"]
    assert [r.seq for r in ap_source.quarantine(df).collect()] == [1]
    assert [r.value for r in ap_source.leaf_values(df, "name").collect()] == ["A & B"]


def test_review_sheet_is_never_overwritten(spark, tmp_path):
    from invrecon.sinks.review import SheetExistsError, write_sheet
    df = spark.createDataFrame([("a",)], "line string")
    path = str(tmp_path / "sheet")
    write_sheet(df, "line", ["line"], path)
    with pytest.raises(SheetExistsError):
        write_sheet(df, "line", ["line"], path)


def test_store_append_writes_nothing_when_nothing_is_new(spark, tmp_path):
    from invrecon.sinks.store import append
    from invrecon.sources.store import STORE_SCHEMA
    empty = spark.createDataFrame([], STORE_SCHEMA)
    assert append(empty, str(tmp_path / "store")) is False
    assert not (tmp_path / "store").exists()


def assert_streamed_catalog(spark, root, versions, outcomes):
    """Every id once, every child with its parent, and one device for each created access point."""
    from invrecon.sources import catalog as catalog_source
    current = catalog_source.load_current(spark, root, versions)
    for name in ("sites", "site_locations", "devices", "interfaces", "ip_addresses"):
        ids = current.table(name).select("id")
        assert ids.count() == ids.distinct().count(), name
    added = current.devices.join(read_table(spark, root, "devices"), "id", "left_anti")
    assert added.join(current.site_locations, added.location_id == current.site_locations.id, "left_anti").isEmpty()
    assert added.join(current.interfaces, added.id == current.interfaces.device_id, "left_anti").isEmpty()
    assert {row.name for row in added.collect()} >= {name for (_, name), (of, _) in outcomes.items() if of == "created"}
