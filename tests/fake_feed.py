"""A fake feed transport for tests: answers every request with the requested ids as records."""

from __future__ import annotations

import json
import urllib.parse


def answer(url: str, timeout: float):
    ids = urllib.parse.parse_qs(urllib.parse.urlparse(url).query)["ids"][0].split(",")
    if "boom" in ids:
        return 503, "unavailable"
    return 200, json.dumps([{"id": i, "current_price": 1.0} for i in ids])
