"""The wireless controllers' feed: one landed ``<capwap-data>`` element per row.

Each element is parsed once, in Arrow batches, and reduced to the text of the
leaves the jobs use: found by local name at any depth, entities decoded, text
kept as given, null where absent or empty. Only these fields are shuffled,
never the XML. Elements that are not well-formed keep their raw text in
``malformed`` and go to a quarantine.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from invrecon.session import ship_package

# Output field, name of the leaf.
AP_LEAVES = [
    ("ap_name", "name"),
    ("wtp_mac", "wtp-mac"),
    ("ip_addr", "ip-addr"),
    ("wtp_serial_num", "wtp-serial-num"),
    ("wtp_enet_mac", "wtp-enet-mac"),
    ("radio_slots", "radio-slots-in-use"),
    ("model", "model"),
    ("num_slots", "num-slots"),
    ("sw_version", "sw-version"),
    ("location", "location"),
    ("r_policy_tag", "resolved-policy-tag"),
    ("r_site_tag", "resolved-site-tag"),
    ("r_rf_tag", "resolved-rf-tag"),
    ("site_tag_name", "site-tag-name"),
    ("ap_profile", "ap-profile"),
    ("rf_tag_name", "rf-tag-name"),
]

AP_COLUMNS = ["reply_id", "seq"] + [f for f, _ in AP_LEAVES] + ["wlc"]
LANDING_COLUMNS = ["reply_id", "seq", "wlc", "wlc_site", "polled_at", "landed_at"]
XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}

# In well-formed XML whose text stands as it is: a leaf's start tag (with the local name), its text, and an end tag.
LEAF = re.compile(r"""<(?:[^\s/>:]*+:)*+([^\s/>:]++)(?:\s[^"'>]*+(?:"[^"]*+"[^"'>]*+|'[^']*+'[^"'>]*+)*+)?+(?<!/)>([^<]++)</""")
NOT_AS_IT_IS = ("&", "\r", "<!", "<?")


def leaf_texts(xml: str | None) -> dict[str, str] | None:
    """The first text of every leaf element by local name; None if ``xml`` is not well-formed."""
    if not xml or any(mark in xml for mark in NOT_AS_IT_IS):
        return _read_texts(xml)
    # Most elements are as plain as this; the parser then only has to say whether they are well-formed.
    try:
        expat.ParserCreate().Parse(xml, True)
    except expat.ExpatError:
        return None
    return dict(reversed(LEAF.findall(xml)))    # the first text of a name comes last and stays


def _read_texts(xml: str | None) -> dict[str, str] | None:
    """:func:`leaf_texts` of any XML, with entities, comments and sections of character data."""
    found: dict[str, str] = {}
    leaf: list[str] = []     # name and text pieces of the element just opened

    def opened(name: str, _attributes: dict) -> None:
        leaf[:] = [name.rpartition(":")[2]]

    def closed(_name: str) -> None:
        if len(leaf) > 1:
            found.setdefault(leaf[0], "".join(leaf[1:]))
        leaf.clear()

    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.StartElementHandler = opened
    parser.EndElementHandler = closed
    parser.CharacterDataHandler = lambda text: leaf and leaf.append(text)
    try:
        parser.Parse(xml or "", True)
    except expat.ExpatError:
        return None
    return found


def parse(replies: DataFrame, fields: Iterable[str] | None = None, keep: list[str] = LANDING_COLUMNS) -> DataFrame:
    """The columns ``keep``, the chosen record ``fields`` (default all) and ``malformed``."""
    ship_package(replies.sparkSession)
    leaves = [(f, leaf) for f, leaf in AP_LEAVES if fields is None or f in fields]
    texts = [f for f, _ in leaves] + ["malformed"]
    schema = T.StructType([replies.schema[c] for c in keep] + [T.StructField(f, T.StringType())
                                                                          for f in texts])

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = batch.column("xml").to_pylist()
            found = [leaf_texts(xml) for xml in raw]
            columns = [batch.column(c) for c in keep]
            columns += [pa.array([(f or {}).get(leaf) for f in found], pa.string()) for _, leaf in leaves]
            columns.append(pa.array([(xml or "") if f is None else None for xml, f in zip(raw, found)], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, [*keep, *texts])

    return replies.select(*keep, "xml").mapInArrow(parse_batches, schema)


def well_formed(parsed: DataFrame) -> DataFrame:
    """AP records, one per (reply_id, seq); rows equal in both are copies."""
    return parsed.where(F.col("malformed").isNull()).drop("malformed").dropDuplicates(["reply_id", "seq"])


def records(replies: DataFrame) -> DataFrame:
    """Parsed, well-formed AP records of distinct elements, with landing columns."""
    return well_formed(parse(replies))


def reports(replies: DataFrame, fields: Iterable[str] | None = None) -> DataFrame:
    """Well-formed records with re-landed copies left in, for jobs that copies cannot change."""
    return parse(replies, fields).where(F.col("malformed").isNull()).drop("malformed")


def malformed(parsed: DataFrame) -> DataFrame:
    """Distinct elements that are not well-formed XML, with their raw text."""
    return (parsed.where(F.col("malformed").isNotNull())
            .select("reply_id", "seq", "wlc", F.col("malformed").alias("xml")).dropDuplicates(["reply_id", "seq"]))


def quarantine(replies: DataFrame) -> DataFrame:
    return malformed(parse(replies, []))


def leaf_values(replies: DataFrame, tag: str) -> DataFrame:
    """Every text value of elements named ``tag`` at any depth (namespace ignored).

    Only well-formed elements are searched; XPath raises on the others.
    """
    if not tag.replace("-", "").replace("_", "").replace(".", "").isalnum():
        raise ValueError(f"not an element name: {tag!r}")
    xpath = f"//*[local-name()='{tag}']/text()"
    broken = F.from_xml("xml", "struct<_corrupt_record: string>", XML_OPTIONS)["_corrupt_record"].isNotNull()
    found = replies.select("reply_id", "seq", F.when(~broken, F.xpath(F.col("xml"), F.lit(xpath))).alias("values"))
    return found.dropDuplicates(["reply_id", "seq"]).select(F.explode("values").alias("value"))
