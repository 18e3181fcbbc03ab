"""Restore the pages that a crawler did not store again because the server returned "304 Not Modified".

An as-of join matches each such revisit to the latest earlier full response for the same canonical URL. Their cache
validators must match, and the stored headers are then updated as in an HTTP cache (RFC 9111, 3.2 and 4.3.4).
The join is an ordered scan of each URL's timeline, split into ranges for frequently polled URLs. The scan excludes
payloads, which are joined once at the end.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.corpus import let, materialize
from wakeline.llm.urls import canonicalize_url
from wakeline.plans.joins import salted_join
from wakeline.plans.ordered import Ordered, forward_fill

RESOLVED = "resolved"

# Headers that describe the stored payload or are hop-by-hop. A revisit must not overwrite them.
FROZEN_HEADERS = (
    "content-length",
    "content-encoding",
    "content-range",
    "content-type",
    "content-md5",
    "content-digest",
    "transfer-encoding",
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "upgrade",
)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in `records`, which has the output schema of `warc.parse_archives`.

    If `outcome` is `resolved`, then `status`, `headers` and `payload` hold the restored response. Otherwise they are
    null and `outcome` is `unplaceable` (no date or no absolute URL), `no_earlier_response`, `validator_mismatch`, or
    `no_validator` (nothing to compare). `original_id` and `original_date` identify the candidate response.

    A full response has status 200 or 203 and is not truncated; a null payload is treated as empty. The response must
    be strictly earlier than the revisit, and timestamp ties are broken by the greatest `record_id`. Duplicate
    responses count once, while duplicate revisits each produce a row. Extra columns are ignored, and the result is
    empty if there are no revisits.
    """
    is_full = (
        (F.col("warc_type") == "response")
        & F.col("status").isin(200, 203)
        & F.col("truncated").isNull()
    )
    is_not_modified = (F.col("status") == 304) | F.col("profile").contains(
        "/revisit/server-not-modified"
    )
    is_revisit = F.col("warc_type").isin("revisit", "response") & is_not_modified
    capture_key = F.unhex(
        F.sha2(
            F.to_json(F.struct("record_id", "target_uri", F.unix_micros("warc_date"))),
            256,
        )
    )

    metadata = materialize(
        records.where(is_full | is_revisit).select(
            "record_id",
            "target_uri",
            "warc_date",
            "status",
            F.coalesce("headers", F.array()).alias("headers"),
            canonicalize_url(F.col("target_uri")).alias("canonical_url"),
            F.coalesce(is_full, F.lit(False)).alias("is_full"),
            capture_key.alias("capture"),
        )
    )
    revisits = _with_originals(metadata).withColumn("outcome", _resolution_outcome())
    is_resolved = F.col("outcome") == RESOLVED
    original = F.col("original")
    resolutions = revisits.select(
        "record_id",
        "target_uri",
        "canonical_url",
        "warc_date",
        "outcome",
        original["record_id"].alias("original_id"),
        original["warc_date"].alias("original_date"),
        F.when(is_resolved, original["status"]).alias("status"),
        F.when(is_resolved, merge_headers(original["headers"], F.col("headers"))).alias(
            "headers"
        ),
        # Unresolved revisits join on their own key to avoid skew from null join keys.
        F.when(is_resolved, original["capture"])
        .otherwise(F.col("capture"))
        .alias("capture"),
    )
    payloads = (
        records.where(is_full)
        .groupBy(capture_key.alias("capture"))
        .agg(F.max("payload").alias("payload"))
    )
    restored = salted_join(
        materialize(resolutions), payloads, ["capture"], "left"
    ).drop("capture")
    return restored.withColumn(
        "payload", F.when(is_resolved, F.coalesce("payload", F.lit(b"")))
    )


def get_header(headers: Column, name: str) -> Column:
    """Return the first value of the header `name` (given in lowercase), or null if it is missing."""
    return F.get(_get_header_values(headers, name), 0)


def merge_headers(stored_headers: Column, new_headers: Column) -> Column:
    """Return the stored headers that are not overridden, followed by the new headers that are allowed as updates."""
    hop_by_hop_names = F.split(
        F.lower(F.array_join(_get_header_values(new_headers, "connection"), ",")),
        r"\s*,\s*",
    )

    def is_updatable(field: Column) -> Column:
        name = F.lower(field["name"])
        return ~name.isin(*FROZEN_HEADERS) & ~F.array_contains(hop_by_hop_names, name)

    def apply_updates(updates: Column) -> Column:
        names = F.transform(updates, lambda field: F.lower(field["name"]))
        return F.concat(
            F.filter(
                stored_headers,
                lambda field: ~F.array_contains(names, F.lower(field["name"])),
            ),
            updates,
        )

    return let(F.filter(new_headers, is_updatable), apply_updates)


def _get_header_values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda field: F.lower(field["name"]) == name)["value"]


def _with_originals(metadata: DataFrame) -> DataFrame:
    """Return the revisits, each with the latest earlier full response as `original`."""
    has_url_and_date = (
        F.col("canonical_url").isNotNull() & F.col("warc_date").isNotNull()
    )
    valid_records = metadata.where(has_url_and_date).withColumn(
        "tie_break", F.coalesce("record_id", F.lit(""))
    )
    timeline = Ordered.of(
        valid_records,
        ["canonical_url"],
        ["warc_date", "is_full", "tie_break", "capture"],
    )
    response = F.when(
        F.col("is_full"),
        F.struct("record_id", "warc_date", "status", "headers", "capture"),
    )
    joined = timeline.scan(original=forward_fill(response)).rows.select(
        *metadata.columns, "original"
    )
    return joined.unionByName(
        metadata.where(~has_url_and_date), allowMissingColumns=True
    ).where(~F.col("is_full"))


def _resolution_outcome() -> Column:
    new_headers = F.col("headers")
    stored_headers = F.col("original.headers")
    new_etag = get_header(new_headers, "etag")
    stored_etag = get_header(stored_headers, "etag")
    # A strong ETag matches only the same strong ETag; a weak ETag also matches its strong form.
    etags_match = (new_etag == stored_etag) | (
        new_etag == F.concat(F.lit("W/"), stored_etag)
    )
    validators_match = F.coalesce(
        etags_match,
        get_header(new_headers, "last-modified")
        == get_header(stored_headers, "last-modified"),
    )
    return (
        F.when(
            F.col("canonical_url").isNull() | F.col("warc_date").isNull(), "unplaceable"
        )
        .when(F.col("original").isNull(), "no_earlier_response")
        .when(validators_match, RESOLVED)
        .when(~validators_match, "validator_mismatch")
        .otherwise("no_validator")
    )
