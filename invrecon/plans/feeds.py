"""Jobs that every feed has a form of, by the feed's name: ``csv``, ``controller`` or ``ap``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from invrecon.plans import ap_jobs, controller_jobs, sheet_jobs


def _form(feed: str, **forms):
    if feed not in forms:
        raise ValueError(f"no form for the feed {feed!r}; there is one for {', '.join(forms)}")
    return forms[feed]


def distinct_labels(spark: SparkSession, root: str, feed: str = "csv") -> DataFrame:
    """A feed's distinct model labels with the number of rows that carry each; NA tokens are no labels."""
    return _form(feed, csv=sheet_jobs.distinct_labels_csv, controller=controller_jobs.distinct_labels_controller,
                 ap=ap_jobs.distinct_labels_ap)(spark, root)


def derive_ip_addresses(spark: SparkSession, root: str, feed: str = "csv") -> DataFrame:
    """The addresses that a feed's import creates for its new devices."""
    return _form(feed, csv=sheet_jobs.derive_ip_addresses_csv, controller=controller_jobs.derive_ip_addresses_controller,
                 ap=ap_jobs.derive_ip_addresses_ap)(spark, root)


def with_custom_fields(spark: SparkSession, root: str, feed: str = "csv") -> DataFrame:
    """The custom fields of a feed's devices, a row for each field."""
    return _form(feed, csv=sheet_jobs.with_custom_fields_csv, ap=ap_jobs.with_custom_fields_ap)(spark, root)


def ensure_sites(spark: SparkSession, root: str, feed: str = "csv") -> DataFrame:
    """The sites that a feed names and the catalog lacks."""
    return _form(feed, csv=sheet_jobs.ensure_sites_csv, ap=ap_jobs.ensure_sites_ap)(spark, root)
