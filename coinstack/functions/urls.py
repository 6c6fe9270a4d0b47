"""Request URL helpers: access-key redaction and the ids a request asked for."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Query parameter carrying the feed's access key.
ACCESS_KEY_PARAM = "x_demo_key"
REDACTED = "REDACTED"


def redact_access_key(url: Column, param: str = ACCESS_KEY_PARAM) -> Column:
    """Replace the value of ``param`` (up to the next ``&`` or the end) with REDACTED."""
    return F.regexp_replace(url, rf"([?&]{param}=)[^&]*", rf"$1{REDACTED}")


def redact_text(text: Column, param: str = ACCESS_KEY_PARAM) -> Column:
    """Redact the key wherever ``param=`` occurs in free text such as error messages."""
    return F.regexp_replace(text, rf"({param}=)[^&\s\"']*", rf"$1{REDACTED}")


def requested_ids(url: Column) -> Column:
    """The ``ids`` query parameter split on ``%2C`` and URL-decoded, empty tokens dropped."""
    raw = F.regexp_extract(url, r"[?&]ids=([^&#]*)", 1)
    tokens = F.split(raw, "%2C")
    return F.filter(F.transform(tokens, lambda t: F.try_url_decode(t)), lambda t: t != "")
