"""Whole reply files: every element is accounted for, whatever is broken around it."""

from __future__ import annotations

import datetime

from invrecon.session import fresh_dir
from invrecon.sources import ap_files

NAME = "wlc_a_20260304-120501.xml"


def element(name: str, note: str = "") -> str:
    return f"<capwap-data><name>{name}</name>{note}<model>M-1</model></capwap-data>"


def test_every_element_is_accounted_for(spark):
    # All replies here are made up for the test.
    good = "<rpc-reply>\n" + "\n".join(element(f"ap{i}") for i in range(4)) + "</rpc-reply>"
    cut = element("ap0") + "<capwap-data><name>ap1" + element("ap2", "a & b") + element("ap3", "<x>") + element("ap4") + \
        "<capwap-data><name>ap5</name>"
    rows = [(1, NAME, good), (1, NAME, good), (2, "other.xml", cut), (3, NAME, "<rpc-error/>"), (4, "a_20261399-000000.xml", "")]
    path = fresh_dir(spark, "replies")
    ap_files.land(spark.createDataFrame(rows, "file_id long, file_name string, content string"), path)
    found = {(row.file_id, row.seq): row for row in ap_files.read(spark, path).collect()}
    assert {key: (row.state, row.ap_name) for key, row in found.items()} == {
        **{(1, i): ("read", f"ap{i}") for i in range(4)}, (2, 0): ("read", "ap0"), (2, 1): ("broken", None),
        (2, 2): ("broken", None), (2, 3): ("broken", None), (2, 4): ("read", "ap4"), (2, 5): ("broken", None),
        (3, None): ("no_aps", None), (4, None): ("no_aps", None)}
    assert found[1, 0].wlc == "wlc_a" and found[1, 0].polled_at == datetime.datetime(2026, 3, 4, 12, 5, 1)
    assert found[2, 0].wlc is found[2, 0].polled_at is found[4, None].wlc is None
    assert found[2, 1].xml == "<capwap-data><name>ap1" and found[2, 0].xml is None


def test_a_large_file_is_read_in_parts(spark, tmp_path):
    text = "<rpc-reply>" + "".join(element(f"ap{i}") for i in range(2_000)) + "</rpc-reply>"
    (tmp_path / NAME).write_text(text)
    (tmp_path / "wlc-b_20260304-120501.xml").write_text(element("only"))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 5
        found = ap_files.read(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted((row.wlc, row.seq, row.ap_name) for row in found) == sorted(
        [("wlc_a", i, f"ap{i}") for i in range(2_000)] + [("wlc-b", 0, "only")])
