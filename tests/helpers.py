"""Builders of small input tables for the tests."""

from mailsieve.sources.catalog import accepted_feeds
from mailsieve.sources.fetches import fetch_states

FEED_SCHEMA = (
    "source_id string, priority int, location string, format string, role string, patterns array<string>, "
    "unescape boolean, encoding string, polled boolean, optional boolean, managed boolean"
)
PAYLOAD_SCHEMA = "run_id string, source_id string, fetch_seq int, http_status int, fetch_error string, body binary"


def feed(source_id, fmt="list", role="block", patterns=None, unescape=False, encoding=None, polled=False,
         priority=1, managed=False, optional=False, location=None):
    return (source_id, priority, location or f"https://{source_id}.example/list", fmt, role, patterns, unescape,
            encoding, polled, optional, managed)


def fetches(spark, feeds, bodies):
    """bodies: list of (source_id, fetch_seq, body bytes or None[, http_status, fetch_error])."""
    rows = []
    for b in bodies:
        sid, seq, body = b[0], b[1], b[2]
        status = b[3] if len(b) > 3 else 200
        err = b[4] if len(b) > 4 else None
        rows.append(("r1", sid, seq, status, err, None if body is None else bytearray(body)))
    catalog = accepted_feeds(spark.createDataFrame(feeds, FEED_SCHEMA))
    return fetch_states(spark.createDataFrame(rows, PAYLOAD_SCHEMA), catalog)
