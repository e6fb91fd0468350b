"""Network inventory reconciliation on Spark.

The package turns raw device feeds (a spreadsheet, a network controller's
JSON replies and wireless controllers' XML replies) into safe, re-runnable
changes to an asset catalog: it cleans each feed, matches free-text model
labels to catalog device types, creates the sites, locations, roles and
types a feed needs, and inserts devices, interfaces and addresses, giving
every input row exactly one outcome.

Layout:

* ``sources``   readers for catalog snapshots, feeds, the match store and review sheets
* ``functions`` column expressions (NA tokens, slugs, keys, ids, XML leaves, scores)
* ``operators`` DataFrame-to-DataFrame building blocks (matching, reconciling, merging)
* ``plans``     end-to-end jobs that read tables under a root path and return results
* ``sinks``     writers for review sheets, the match store, payloads and catalog versions
* ``streaming`` Structured Streaming variants of the feed imports
"""

__version__ = "0.1.0"
