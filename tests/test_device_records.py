"""Linking device records and reading landed AP elements and JSON replies."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from invrecon.plans import device_records
from invrecon.sources import ap as ap_source
from invrecon.sources import controller as ctl_source


def test_linked_records_equal_a_search_through_neighbours(spark, odd_dir):
    rows = device_records.link_device_records(spark, odd_dir).collect()
    records = [(r.source, r.name, r.address, r.serial) for r in rows]
    assert len(records) == len(set(records)) == device_records._mentions(spark, odd_dir).select(
        "source", "name", "address", "serial").distinct().count()
    sharing: dict = {}

    def keys(record):
        _, name, address, serial = record
        return [("serial", serial)] * (serial is not None) + [(name, address)] * (None not in (name, address))

    for record in records:
        for key in keys(record):
            sharing.setdefault(key, []).append(record)
    want, seen = {}, set()
    for record in records:
        if record in seen:
            continue
        group, todo = {record}, [record]
        while todo:
            for key in keys(todo.pop()):
                new = set(sharing.pop(key, ())) - group
                group |= new
                todo += new
        seen |= group
        serials = {s for *_, s in group if s is not None}
        _, name, address, _ = record
        device = min(serials) if serials else f"{name}/{address}" if keys(record) else None
        want |= {r: (device, len(serials), any(g[0] == "catalog" for g in group)) for r in group}
    assert {rec: (r.device, r.n_serials, r.in_catalog) for rec, r in zip(records, rows)} == want


def test_ap_leaves_are_found_at_any_depth_and_kept_as_given(spark):
    # Elements made up for the test.
    xmls = ["<capwap-data><x><n:name> pad &amp; </n:name><y><model>M1</model></y></x><ip-addr/></capwap-data>",
            "<capwap-data><name>cut</capwap-data>"]
    replies = spark.createDataFrame(
        [(1, i, "w", "s", xml) for i, xml in enumerate(xmls)] * 2, "reply_id bigint, seq int, wlc string, wlc_site string, xml string"
    ).withColumn("polled_at", F.current_timestamp()).withColumn("landed_at", F.current_timestamp())
    [record] = ap_source.records(replies).collect()
    assert (record.ap_name, record.model, record.ip_addr, record.location) == (" pad & ", "M1", None, None)
    assert [(r.seq, r.xml) for r in ap_source.quarantine(replies).collect()] == [(1, xmls[1])]


def test_every_landed_json_reply_is_read_or_quarantined(spark, tmp_path):
    # Replies made up for the test: a whole one, a broken one and one without its id.
    lines = [json.dumps({"reply_id": 7, "controller": "c", "response": [{"hostname": "h"}]}),
             '{"reply_id": 8, "contr', json.dumps({"controller": "c", "response": []})]
    (tmp_path / "replies.json").write_text("\n".join(lines) + "\n\n")
    good, bad = ctl_source.read_reply_json(spark, str(tmp_path))
    assert [(r.reply_id, r.response[0].hostname) for r in good.collect()] == [(7, "h")]
    assert sorted(r.value for r in bad.collect()) == sorted(lines[1:])
