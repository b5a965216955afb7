"""Convert web pages to WARC records, and assemble records into one row per capture."""

import string
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    count,
    explode,
    format_string,
    get,
    inline,
    length,
    lit,
    lpad,
    md5,
    monotonically_increasing_id,
    nvl,
    regexp_extract,
    regexp_replace,
    sha1,
    sort_array,
    struct,
    substring_index,
    to_json,
    translate,
    when,
)

from accesslens.functions.arrays import bind
from accesslens.llm.components import connected_components
from accesslens.llm.warc_files import HEADER_FIELDS, extract_header_values
from accesslens.operators.joins import lookup
from accesslens.sources.scratch import Scratch

# Record types that hold captured content, and the companion types that describe it.
CAPTURE_RECORD_TYPES = ("response", "revisit", "resource")
COMPANION_RECORD_TYPES = ("request", "metadata")
# Standard WARC profile URI for a revisit with an identical payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
PAGE_ID_FIELD = "page-id"


def base32_sha1(payload: Column) -> Column:
    """Return the SHA-1 of `payload` in Base32 (RFC 4648), the encoding used for WARC digests."""

    def hex_to_base32(digest: Column) -> Column:
        parts = (
            lpad(conv(digest.substr(pos, 10), 16, 32), 8, "0")
            for pos in range(1, 41, 10)
        )
        conv_alphabet = (string.digits + string.ascii_uppercase)[:32]
        return translate(
            concat(*parts), conv_alphabet, string.ascii_uppercase + "234567"
        )

    return bind(sha1(payload), hex_to_base32)


def build_page_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = 0
) -> DataFrame:
    """Build a response or revisit and its companions for each row of `pages` (page_id, url, html).

    The request and metadata records reference it through `concurrent_to`, and the metadata holds
    the page_id. Identical payloads of at least `min_revisit_bytes` are deduplicated: the largest
    page_id gets the response and the others get revisits, with null ids sorting lowest. Null html
    is treated as empty and a null url as `about:blank`. Record ids are derived from the content,
    so duplicate rows produce identical records. Other columns are ignored.
    """
    payload = coalesce(col("html"), lit("")).cast("binary")
    uri = regexp_replace(
        coalesce(col("url"), lit("about:blank")), r"[\x00-\x20]", "%20"
    )
    captures = pages.select(
        "page_id",
        uri.alias("uri"),
        payload.alias("payload"),
        base32_sha1(payload).alias("digest"),
    ).withColumn("key", md5(format_string("%s %s %s", "page_id", "digest", "uri")))
    originals = Scratch(pages.sparkSession).save(
        captures.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "key"))["key"].alias("original"),
            count("*").alias("n"),
        )
        .filter("n > 1")
        .drop("n")
    )
    is_revisit = coalesce(col("original") != col("key"), lit(False))
    capture_id = _record_id("capture", "key")
    request_target = concat(lit("/"), regexp_extract("uri", r"://[^/?#]*/?([^#]*)", 1))
    host = regexp_extract("uri", r"://([^/?#]*)", 1)
    response_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    transaction = [
        _record(
            record_type=when(is_revisit, "revisit").otherwise("response"),
            record_id=capture_id,
            refers_to=when(is_revisit, _record_id("capture", "original")),
            profile=when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
            payload_digest=concat(lit("sha1:"), "digest"),
            content_type=lit("application/http; msgtype=response"),
            http_head=format_string(f"{response_template}\r\n\r\n", length("payload")),
            payload=when(~is_revisit, col("payload")),
        ),
        _record(
            record_type=lit("request"),
            record_id=_record_id("request", "key"),
            concurrent_to=array(capture_id),
            content_type=lit("application/http; msgtype=request"),
            http_head=format_string(
                "GET %s HTTP/1.1\r\nHost: %s\r\n\r\n", request_target, host
            ),
        ),
        _record(
            record_type=lit("metadata"),
            record_id=_record_id("metadata", "key"),
            concurrent_to=array(capture_id),
            content_type=lit("application/warc-fields"),
            payload=concat(lit(f"{PAGE_ID_FIELD}: "), "page_id", lit("\r\n")).cast(
                "binary"
            ),
        ),
    ]
    records = lookup(captures, originals, "digest", "left").select(
        inline(array(*transaction))
    )
    return records.withColumn(
        "date", lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture: `capture_id`, `response`, and `requests` and `metadata` arrays.

    `records` requires record_type, record_id and concurrent_to; all its columns are nested in the
    output. It is scanned several times, so materialize it first. `response` is a response, revisit
    or resource record. A request or metadata record joins every capture record that it references
    or is referenced by, falling back to the nearest transitively linked ones. Records may come
    from any archives in any order.

    Orphans are preserved: companions of a missing record form a capture with a null response, and
    a record without an id or links forms its own capture. Records are deduplicated by id, keeping
    the one that sorts first. Other record types, such as warcinfo, are excluded. Payloads are
    never truncated, and empty input produces empty output.
    """
    content_id = sha1(to_json(struct("*")))
    referenced_ids = coalesce(array_compact("concurrent_to"), array())
    nodes = records.filter(
        col("record_type").isin(*CAPTURE_RECORD_TYPES, *COMPANION_RECORD_TYPES)
    ).select(
        coalesce("record_id", content_id).alias("id"),
        col("record_type").isin(*CAPTURE_RECORD_TYPES).alias("is_capture"),
        referenced_ids.alias("named"),
        struct("*").alias("record"),
    )
    captures = nodes.filter("is_capture")
    companions = nodes.filter("NOT is_capture")
    companion_links = companions.select(
        "id", explode("named").alias("target")
    ).distinct()

    capture_ids = captures.select("id", col("id").alias("capture_id")).distinct()
    capture_links = captures.select(
        explode("named").alias("id"), col("id").alias("capture_id")
    )
    scratch = Scratch(records.sparkSession)
    direct_members = (
        _join_link_targets(companion_links, capture_ids)
        .union(capture_links.join(capture_ids, "id", "left_anti"))
        .distinct()
    )
    members = scratch.save(capture_ids.union(direct_members))
    unmatched = scratch.save(
        companions.select("id").join(members, "id", "left_anti").distinct()
    )
    if not unmatched.isEmpty():
        members = members.union(
            _resolve_indirect_captures(
                unmatched, scratch.save(companion_links), members, scratch
            )
        )
    deduplicated = nodes.groupBy("id").agg(F.min("record").alias("record"))

    def filter_by_type(*types: str) -> Column:
        return F.filter("records", lambda record: record["record_type"].isin(*types))

    return (
        deduplicated.join(members, "id")
        .groupBy("capture_id")
        .agg(sort_array(collect_list("record")).alias("records"))
        .select(
            "capture_id",
            get(filter_by_type(*CAPTURE_RECORD_TYPES), 0).alias("response"),
            filter_by_type("request").alias("requests"),
            filter_by_type("metadata").alias("metadata"),
        )
    )


def build_archive_manifest(records: DataFrame) -> DataFrame:
    """Build a manifest of archived `build_page_records` output from the payloads read back.

    Returns one row per capture with `page_id`, `payload_bytes`, `payload_digest`, `record_type`,
    `refers_to`, `target_uri` and `request_line`. A revisit takes its size and digest from the
    original response, whose page_id is `refers_to`; all three are null if the original is missing.
    """
    spark = records.sparkSession
    has_full_payload = col("record_type").isin("response", "resource")
    metadata_text = when(
        col("record_type") == "metadata", col("payload").cast("string")
    )
    # Compute sizes and digests during the scan to avoid shuffling payloads.
    record_summaries = records.select(
        "record_type",
        "record_id",
        "concurrent_to",
        "refers_to",
        when(col("record_type").isin(*CAPTURE_RECORD_TYPES), col("target_uri")).alias(
            "target_uri"
        ),
        when(has_full_payload, length("payload")).cast("bigint").alias("size"),
        when(has_full_payload, base32_sha1(col("payload"))).alias("digest"),
        substring_index("http_head", "\r\n", 1).alias("first_line"),
        get(extract_header_values(metadata_text, PAGE_ID_FIELD), 0)
        .try_cast("bigint")
        .alias("noted_id"),
    )
    with Scratch(spark) as scratch:
        captures = scratch.save(
            assemble_captures(scratch.save(record_summaries)).select(
                "response.*",
                array_max("metadata.noted_id").alias("page_id"),
                get("requests.first_line", 0).alias("request_line"),
            )
        )
        originals = captures.filter("digest IS NOT NULL").select(
            col("record_id").alias("refers_to"),
            struct("page_id", "size", "digest").alias("original"),
        )
        revisits = lookup(
            captures.filter("refers_to IS NOT NULL"), originals, "refers_to", "left"
        )
        resolved = revisits.unionByName(captures.filter("refers_to IS NULL"), True)
        return Scratch(spark).save(
            resolved.select(
                "page_id",
                coalesce("size", "original.size").alias("payload_bytes"),
                coalesce("digest", "original.digest").alias("payload_digest"),
                "record_type",
                col("original.page_id").alias("refers_to"),
                "target_uri",
                "request_line",
            )
        )


def _join_link_targets(links: DataFrame, members: DataFrame) -> DataFrame:
    return links.join(members.withColumnRenamed("id", "target"), "target").drop(
        "target"
    )


def _resolve_indirect_captures(
    unmatched: DataFrame,
    companion_links: DataFrame,
    members: DataFrame,
    scratch: Scratch,
) -> DataFrame:
    """Resolve the `capture_id` of each companion that has no direct link to a capture record.

    Capture ids are propagated breadth-first along the links. The remaining records are grouped
    into connected components, each identified by the smallest missing record id it references,
    or by its smallest member id if none is missing.
    """
    links = companion_links.union(companion_links.select("target", "id")).join(
        unmatched, "id", "left_semi"
    )
    links = scratch.save(links)
    resolved = members.limit(0)
    frontier = members
    while True:
        frontier = scratch.save(
            _join_link_targets(links, frontier).join(unmatched, "id").distinct()
        )
        if frontier.isEmpty():
            break
        resolved = resolved.union(frontier)
        unmatched = scratch.save(unmatched.join(frontier, "id", "left_anti"))

    edges = companion_links.join(unmatched, "id", "left_semi")
    nodes = unmatched.selectExpr("id", "true AS present").union(
        edges.selectExpr("target", "false")
    )
    nodes = nodes.groupBy("id").agg(F.max("present").alias("present"))
    nodes = scratch.save(nodes.withColumn("node", monotonically_increasing_id()))
    targets = nodes.selectExpr("id AS target", "node AS other")
    indexed_edges = (
        edges.join(nodes, "id").join(targets, "target").select("node", "other")
    )
    components = connected_components(indexed_edges, scratch)
    nodes = nodes.join(components, "node", "left").withColumn(
        "root", nvl("component_id", "node")
    )
    capture_ids = nodes.groupBy("root").agg(
        F.min(struct("present", "id"))["id"].alias("capture_id")
    )
    return resolved.union(
        lookup(nodes, capture_ids, "root").filter("present")["id", "capture_id"]
    )


def _record_id(role: str, key_col: str) -> Column:
    """Build a name-based UUID from a record's role and its capture key."""
    digest = md5(concat(lit(role), key_col))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _record(**fields: Column) -> Column:
    field_types = dict.fromkeys([*HEADER_FIELDS, "http_head"], "string")
    field_types |= {"concurrent_to": "array<string>", "payload": "binary"}
    fields["target_uri"] = col("uri")
    return struct(
        *(
            fields.get(name, lit(None)).cast(dtype).alias(name)
            for name, dtype in field_types.items()
        )
    )
