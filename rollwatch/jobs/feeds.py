"""Load published JSON documents and publish the momentum scan as a feed."""

import logging

from pyspark.sql import DataFrame

from rollwatch.operators.bundles import bundle_records, parse_bundles
from rollwatch.operators.documents import unreadable_documents
from rollwatch.operators.momentum import ScanRule, build_feed_pages, scan_momentum
from rollwatch.operators.scanner import parse_feeds, extract_scanner_hits
from rollwatch.operators.screen import front_month_metrics
from rollwatch.paths import list_names
from rollwatch.sinks.files import write_text_files
from rollwatch.sinks.findings import record_findings
from rollwatch.staging import stage

log = logging.getLogger(__name__)


def load_bundles(bundles: DataFrame, output: str) -> DataFrame:
    """Parse published bundles into records. Unreadable bundles are recorded as findings under ``output``."""
    return bundle_records(_record_unreadable(parse_bundles(bundles), output))


def load_feeds(feeds: DataFrame, output: str) -> DataFrame:
    """Extract the hits from scanner feeds. Unreadable feeds are recorded as findings under ``output``."""
    return extract_scanner_hits(_record_unreadable(parse_feeds(feeds), output))


def publish_momentum_scan(
    quotes: DataFrame, feeds: DataFrame, output: str, rule: ScanRule = ScanRule()
) -> DataFrame:
    """Write the momentum scan as a paginated feed and return its hits.

    ``output`` must be empty, or stale pages from an earlier scan with a different rule could remain.
    """
    if list_names(quotes.sparkSession, output):
        raise FileExistsError(
            f"{output} is not empty; each scan needs a folder of its own"
        )
    hits = scan_momentum(
        front_month_metrics(quotes), extract_scanner_hits(parse_feeds(feeds)), rule
    )
    page_count = write_text_files(build_feed_pages(hits, "scan"), output)
    log.info("wrote %d feed documents to %s", page_count, output)
    return hits


def _record_unreadable(parsed: DataFrame, output: str) -> DataFrame:
    parsed = stage(parsed)
    record_findings(unreadable_documents(parsed), output, "unreadable_documents")
    return parsed
