"""Publishing and merging catalog versions, and the forms of jobs by feed."""

from __future__ import annotations

import pytest

from invrecon.plans import feeds, sheet_jobs
from invrecon.sources import catalog as catalog_source


def publish_made_up_site(spark, root, versions, name, number):
    current = catalog_source.load_current(spark, root, versions)
    site = current.sites.limit(1).drop("id", "name", "slug").crossJoin(
        spark.createDataFrame([(number, name, name)], "id long, name string, slug string"))
    return catalog_source.publish(spark, current, {"sites": site}, versions)


def test_a_published_version_holds_the_catalog_and_the_inserts(spark, small_dir):
    rows = {row.table_name: row for row in sheet_jobs.publish_catalog_version(spark, small_dir).collect()}
    base = catalog_source.load(spark, small_dir)
    created = sheet_jobs.insert_devices(spark, small_dir).count()
    assert rows["devices"].row_count == base.devices.count() + created and created > 0
    assert rows["device_types"].row_count == base.device_types.count()


@pytest.mark.parametrize("feed", ["csv", "controller", "ap"])
def test_labels_of_every_feed_are_without_na_tokens(spark, odd_dir, feed):
    labels = {row.label for row in feeds.distinct_labels(spark, odd_dir, feed).collect()}
    assert labels and not labels & {None, "", "NA", "N/A", "null", "nan", "#N/A"}


def test_unknown_feeds_are_refused(spark, small_dir):
    with pytest.raises(ValueError):
        feeds.ensure_sites(spark, small_dir, "controller")
