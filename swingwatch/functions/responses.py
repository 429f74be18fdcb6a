"""Column expressions for URLs and HTTP response logs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from swingwatch.functions import ColumnOrName, as_column

# HTTP redirect status codes, and the maximum number of redirects to follow.
REDIRECT_STATUSES = (301, 302, 303, 307, 308)
MAX_REDIRECTS = 30


def is_html_response(
    status_code: ColumnOrName = "status_code",
    content_type: ColumnOrName = "content_type",
) -> Column:
    """Check for status 200 and a content type containing "html" (case-insensitive). Never null."""
    is_html = (as_column(status_code) == 200) & as_column(content_type).rlike(
        "(?i)html"
    )
    return F.coalesce(is_html, F.lit(False))


def is_accepted() -> Column:
    """Check whether a response is an HTML page fetched without a transport error."""
    return F.isnull("error") & is_html_response()


def is_redirect() -> Column:
    """Check whether a response is a redirect with a target URL and no transport error."""
    has_target = F.isnull("error") & F.isnotnull("redirect_url")
    return F.coalesce(
        has_target & F.col("status_code").isin(*REDIRECT_STATUSES), F.lit(False)
    )


def fetch_outcome() -> Column:
    """Classify a response as ``ok`` (accepted), ``fetch_error`` or ``bad_response``."""
    return (
        F.when(F.isnotnull("error"), "fetch_error")
        .when(is_html_response(), "ok")
        .otherwise("bad_response")
    )


def url_host(url: ColumnOrName) -> Column:
    """Extract the lowercased host (the full authority) of a URL, or null if it has no ``://``."""
    return F.when(
        as_column(url).contains("://"),
        F.lower(F.regexp_extract(url, "://([^/?#]*)", 1)),
    )


def entity_url(name: ColumnOrName, template: str) -> Column:
    """Build a URL by substituting the name, unescaped, for ``{}`` in the template."""
    prefix, suffix = _split_template(template)
    return F.concat(F.lit(prefix), name, F.lit(suffix))


def url_encode(name: ColumnOrName) -> Column:
    """Percent-encode a name so that ``?``, ``#`` and ``%`` are not parsed as URL syntax."""
    return F.replace(F.url_encode(name), F.lit("+"), F.lit("%20"))


def matches_template(url: ColumnOrName, template: str) -> Column:
    """Check whether ``entity_url`` could have built this URL from the template."""
    prefix, suffix = _split_template(template)
    url = as_column(url)
    return (
        url.startswith(prefix)
        & url.endswith(suffix)
        & (F.length(url) >= len(prefix + suffix))
    )


def extract_entity_name(url: ColumnOrName, template: str) -> Column:
    """Extract the entity name from a URL that matches the template."""
    prefix, suffix = _split_template(template)
    return F.substring(url, len(prefix) + 1, F.length(url) - len(prefix + suffix))


def _split_template(template: str) -> list[str]:
    if template.count("{}") != 1:
        raise ValueError(
            f"an address template needs exactly one {{}} for the name: {template!r}"
        )
    return template.split("{}")
