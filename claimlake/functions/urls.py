"""URL checks as Column expressions: host, scheme, safety, expiry, file type, storage path."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_

# Hosts that are never fetched (loopback and cloud metadata endpoints).
BLOCKED_HOSTS = ["localhost", "127.0.0.1", "0.0.0.0", "metadata.google.internal", "metadata.aws.internal",
                 "169.254.169.254"]
# Hosts attachments may be fetched from, matched exactly.
DEFAULT_ALLOWED_HOSTS = ["claimdocs.blob-store.example", "files.estimating-hub.example",
                         "media.fieldphoto-store.example", "share.fieldphoto.example"]
# File extensions that may be stored.
ALLOWED_EXTENSIONS = ["pdf", "xml", "txt", "csv", "json", "html", "htm", "xls", "xlsx", "doc", "docx", "esx",
                      "jpg", "jpeg", "png", "gif", "bmp", "tiff", "tif", "webp", "mov", "mp4"]

_SCHEME = r"^([A-Za-z][A-Za-z0-9+.\-]*):"
_NETLOC = r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)"
_PATH = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?([^?#]*)"
_QUERY = r"^[^?#]*\?([^#]*)"


def scheme(url) -> Column:
    return F.nullif(F.lower(F.regexp_extract(col_(url), _SCHEME, 1)), F.lit(""))


def host(url) -> Column:
    """Host of a URL, lower-case, without user info, port or IPv6 brackets; null when absent."""
    netloc = F.regexp_extract(col_(url), _NETLOC, 1)
    hostport = F.substring_index(netloc, "@", -1)
    bracketed = F.regexp_extract(hostport, r"^\[([^\]]*)\]", 1)
    plain = F.substring_index(hostport, ":", 1)
    h = F.when(hostport.startswith("["), bracketed).otherwise(plain)
    return F.nullif(F.lower(h), F.lit(""))


def path(url) -> Column:
    return F.regexp_extract(col_(url), _PATH, 1)


def query(url) -> Column:
    return F.regexp_extract(col_(url), _QUERY, 1)


def last_segment(url) -> Column:
    return F.substring_index(path(url), "/", -1)


def query_param(url, name: str, case_insensitive: bool = True) -> Column:
    """First value of query key ``name`` (case-insensitive by default), or null."""
    pattern = (r"(?i)" if case_insensitive else "") + r"(?:^|&)" + name + r"=([^&]*)"
    q = query(url)
    return F.when(q.rlike(pattern), F.regexp_extract(q, pattern, 1))


def _ipv4_octets(h: Column):
    return [F.get(F.split(h, r"\."), i).cast("int") for i in range(4)]


def is_private_address(h) -> Column:
    """IP literal in a private, loopback or link-local range."""
    h = col_(h)
    v4 = h.rlike(r"^(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(\.(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)){3}$")
    a, b, _, _ = _ipv4_octets(h)
    private_v4 = v4 & ((a == 10) | ((a == 172) & (b >= 16) & (b <= 31)) | ((a == 192) & (b == 168))
                       | ((a == 169) & (b == 254)) | (a == 127))
    v6 = h.contains(":") & h.rlike(r"^[0-9a-f:.]+$")
    private_v6 = v6 & (h.rlike(r"^(0{0,4}:){2,7}0{0,3}1$") | (h == "::1")
                       | h.rlike(r"^fe[89ab][0-9a-f]?:") | h.rlike(r"^f[cd][0-9a-f]{0,2}:"))
    return private_v4 | private_v6


def url_check_parts(url, h, s, allowed_hosts=None) -> Column:
    """First failed safety check given the URL and its (precomputed) host and scheme."""
    allowed = list(allowed_hosts or DEFAULT_ALLOWED_HOSTS)
    u, h, s = col_(url), col_(h), col_(s)
    return (F.when(u == "", "empty")
            .when(h.isNull(), "no_host")
            .when(s.isNull() | ~s.isin("http", "https"), "bad_scheme")
            .when(s != "https", "not_https")
            .when(h.isin(BLOCKED_HOSTS), "blocked_host")
            .when(is_private_address(h), "private_address")
            .when(~h.isin(allowed), "not_allowed")
            .otherwise("ok"))


def url_check(url, allowed_hosts=None) -> Column:
    """First failed safety check: empty, no_host, bad_scheme, not_https, blocked_host,
    private_address, not_allowed; 'ok' when all pass."""
    return url_check_parts(url, host(url), scheme(url), allowed_hosts)


def with_url_check(df, url_col: str, allowed_hosts=None, out: str = "reason"):
    """Adds ``host`` and the check ``out``; host and scheme are extracted once per row."""
    from .text import computed_once

    parts = computed_once(df, {"_host": host(F.col(url_col)), "_scheme": scheme(F.col(url_col))})
    return parts.withColumn(out, url_check_parts(F.col(url_col), F.col("_host"), F.col("_scheme"), allowed_hosts)) \
        .withColumnRenamed("_host", "host").drop("_scheme")


def file_name_parts(url) -> Column:
    """Struct(name, file_type, file) of the last path segment of a URL."""
    seg = last_segment(url)
    has_dot = seg.contains(".")
    ext = F.substring_index(seg, ".", -1)
    name = F.regexp_replace(seg, r"\.[^.]*$", "")
    return F.struct(
        F.when(has_dot, name).otherwise(F.when(seg == "", "unknown").otherwise(seg)).alias("name"),
        F.when(has_dot, F.upper(ext)).otherwise(F.lit("UNKNOWN")).alias("file_type"),
        F.when(has_dot, F.concat(name, F.lit("."), F.lower(ext))).otherwise(
            F.when(seg == "", "unknown").otherwise(seg)).alias("file"),
    )


def blob_path(status_subtype, assignment_id, trace_id, estimate_version, url) -> Column:
    """Storage path ``{subtype}/{assignment}/{trace}/{file name}`` of one attachment."""
    parts = file_name_parts(url)
    sub, asg = col_(status_subtype), col_(assignment_id)
    file_name = (F.when(sub == "firstNoticeOfLossReceived", F.concat(asg, F.lit("_FNOL_"), parts["file"]))
                 .when(sub == "estimatePackageReceived",
                       F.concat(asg, F.lit("_"), F.coalesce(F.nullif(col_(estimate_version), F.lit("")), F.lit("unknown")), F.lit("_"),
                                parts["file"]))
                 .otherwise(F.concat(asg, F.lit("_"), parts["file"])))
    return F.concat_ws("/", sub, asg, col_(trace_id), file_name)


def _ext_of(segment: Column) -> Column:
    return F.when(segment.contains("."), F.nullif(F.lower(F.substring_index(segment, ".", -1)), F.lit("")))


def extension(url) -> Column:
    """File extension (lower-case) of the last path segment; when that has no dot, of the
    first of the filename, file, name query values that has one; else null."""
    u = col_(url)
    seg = last_segment(u)
    from_query = [
        _ext_of(F.substring_index(F.try_url_decode(query_param(u, key, case_insensitive=False)), "/", -1))
        for key in ("filename", "file", "name")
    ]
    return F.when(seg.contains("."), _ext_of(seg)).otherwise(F.coalesce(*from_query))


def s3_expiry(url) -> Column:
    """Struct(url_type, expires_at) of a signed link: S3 (X-Amz-Date + X-Amz-Expires s) or
    vendor (systemDate + expires, epoch ms)."""
    u = col_(url)
    amz_date = query_param(u, "X-Amz-Date")
    amz_exp = query_param(u, "X-Amz-Expires")
    sys_date = query_param(u, "systemDate")
    exp_ms = query_param(u, "expires")
    s3 = amz_date.isNotNull() & amz_exp.isNotNull()
    vendor = sys_date.isNotNull() & exp_ms.isNotNull()
    s3_start = F.when(amz_date.rlike(r"^\d{8}T\d{6}Z$"), F.try_to_timestamp(amz_date, F.lit("yyyyMMdd'T'HHmmss'Z'")))
    s3_secs = F.when(F.trim(amz_exp).rlike(r"^[+-]?\d+$"), F.trim(amz_exp).try_cast("bigint"))
    s3_at = F.timestamp_micros(F.unix_micros(s3_start) + s3_secs * F.lit(1_000_000))
    v_start = F.when(F.trim(sys_date).rlike(r"^[+-]?\d+$"), F.trim(sys_date).try_cast("bigint"))
    v_len = F.when(F.trim(exp_ms).rlike(r"^[+-]?\d+$"), F.trim(exp_ms).try_cast("bigint"))
    v_at = F.timestamp_millis(v_start + v_len)
    return F.struct(
        F.when(s3, "s3").when(vendor, "vendor").otherwise("none").alias("url_type"),
        F.when(s3, s3_at).when(vendor, v_at).alias("expires_at"),
    )
