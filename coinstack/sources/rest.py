"""Fetching market snapshots from the REST feed, in parallel id batches.

The ids to fetch form a DataFrame; they are cut into batches of at most
``batch_size`` ids, and each batch becomes one request made on an executor
(``mapInPandas``), so a large id universe is fetched by many tasks at once.
The driver never sees the responses.

Per request the feed's client rules apply:

* an empty id list fails before any call;
* an error status or a transport failure is retried, up to ``attempts``
  calls in all, waiting ``backoff_seconds * n`` after the n-th failure and
  never after the last one;
* HTTP 429 (rate limited) fails at once, without further calls;
* a 200 response whose body is not a JSON array fails at once;
* fewer records than ids asked for is accepted.

The transport and the sleep function are injectable, so the policy can be
tested without a network.  The access key is sent as a query parameter but
is never stored: stored URLs and error texts carry ``REDACTED`` instead.
"""

from __future__ import annotations

import http.client
import json
import math
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinstack.functions.urls import ACCESS_KEY_PARAM, REDACTED

# Transport: (url, timeout seconds) -> (status code, response text) and, if the feed sent it,
# the Retry-After header; raises OSError on failure.
Transport = Callable[[str, float], "tuple[int, str] | tuple[int, str, str | None]"]

# Batch ids of a date start at its day number times this.
BATCHES_PER_DATE = 10**12


class FetchError(RuntimeError):
    """A request failed for good."""


class RateLimitedError(FetchError):
    """The feed answered HTTP 429; the caller must slow down."""


class PayloadShapeError(FetchError):
    """The feed answered 200 with something other than a JSON array."""


@dataclass(frozen=True)
class FetchPolicy:
    attempts: int = 3
    backoff_seconds: float = 2.0
    timeout_seconds: float = 30.0


@dataclass(frozen=True)
class FeedEndpoint:
    base_url: str = "https://api.coin-feed.example/v1/markets"
    vs_currency: str = "usd"
    api_key: str = ""

    def url(self, ids: list[str]) -> str:
        params = {
            "vs_currency": self.vs_currency,
            "ids": ",".join(ids),
            "order": "market_cap_desc",
            "per_page": str(len(ids)),
            "page": "1",
            "sparkline": "false",
            "price_change_percentage": "24h",
            ACCESS_KEY_PARAM: self.api_key,
        }
        return f"{self.base_url}?{urllib.parse.urlencode(params)}"


def redact(text: str, api_key: str) -> str:
    """Text with the access key (and any ``x_demo_key=`` value) replaced by REDACTED."""
    import re

    out = re.sub(rf"({ACCESS_KEY_PARAM}=)[^&\s\"']*", rf"\g<1>{REDACTED}", text)
    return out.replace(api_key, REDACTED) if api_key else out


def http_transport(url: str, timeout: float) -> tuple[int, str, str | None]:
    """A plain HTTPS GET."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8"), None
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace"), err.headers.get("Retry-After")


def saved_transport(answers) -> Transport:
    """Serve saved answers, each (status, text, retry_after), one for every call."""
    left = iter(answers)

    def answer(url: str, timeout: float) -> tuple[int, str, str | None]:
        saved = next(left, None)
        if saved is None:
            raise OSError("no saved answer left")
        return saved["status"], saved["text"], saved["retry_after"]

    return answer


def fetch_batch(
    ids: list[str],
    endpoint: FeedEndpoint,
    transport: Transport = http_transport,
    sleep: Callable[[float], None] = time.sleep,
    policy: FetchPolicy = FetchPolicy(),
) -> dict:
    """One request under the retry rules; returns the payload text and request metadata.

    Raises :class:`FetchError` (or a subclass) when the request fails for good.
    """
    if not ids:
        raise ValueError("no ids to fetch")
    url = endpoint.url(ids)
    last_error = "no attempt made"
    for attempt in range(1, policy.attempts + 1):
        requested_at = datetime.now(timezone.utc)
        try:
            status, text, *headers = transport(url, policy.timeout_seconds)
        except (OSError, http.client.HTTPException) as err:
            last_error = f"transport failure: {err}"
        else:
            if status == 429:
                wait = f", retry after {headers[0]}" if headers and headers[0] else ""
                raise RateLimitedError(redact(f"HTTP 429 rate limited{wait}: {text}", endpoint.api_key))
            if 200 <= status < 300:
                try:
                    payload = json.loads(text)
                except ValueError as err:
                    # Likely cut off on the way, so worth another try.
                    last_error = f"response is not JSON: {err}"
                else:
                    if not isinstance(payload, list):
                        raise PayloadShapeError("response is not a JSON array")
                    return {
                        "body": text,
                        "status_code": status,
                        "url": redact(url, endpoint.api_key),
                        "requested_at_utc": requested_at,
                        "attempts": attempt,
                        "records": len(payload),
                    }
            else:
                last_error = f"HTTP {status}: {text}"
        if attempt < policy.attempts:
            sleep(policy.backoff_seconds * attempt)
    raise FetchError(redact(f"request failed after {policy.attempts} attempts: {last_error}", endpoint.api_key))


FETCH_SCHEMA = (
    "dt date, batch_id long, mode string, requested_at_utc timestamp, status_code int, url string, "
    "coins array<string>, attempts int, body string, error string"
)


def id_batches(ids: DataFrame, batch_size: int, buckets: int | None = None) -> DataFrame:
    """Cut a column of ids into batches of at most ``batch_size`` ids: (batch_id, coins).

    Ids are spread over hash buckets (``buckets`` defaults to the number the
    ids need), and a bucket larger than the batch size is cut by position, so
    the limit always holds and no task gathers the whole id list.
    """
    distinct = ids.select("coin_id").where(F.col("coin_id").isNotNull()).distinct()
    if buckets is None:
        buckets = max(1, math.ceil(distinct.count() / batch_size))
    bucket = F.pmod(F.xxhash64("coin_id"), F.lit(buckets))
    ranked = distinct.withColumn("bucket", bucket).withColumn(
        "slot", F.row_number().over(Window.partitionBy("bucket").orderBy("coin_id")) - 1
    )
    return (
        ranked.withColumn("part", F.floor(F.col("slot") / batch_size))
        .groupBy("bucket", "part")
        .agg(F.sort_array(F.collect_list("coin_id")).alias("coins"))
        .select((F.col("bucket") * 1_000_000 + F.col("part")).cast("long").alias("batch_id"), "coins")
    )


def batches_for_dates(batches: DataFrame, dates: list) -> DataFrame:
    """Every id batch once for each date, as (dt, batch_id, coins) with ids that no two dates share."""
    days = F.array(*(F.lit(d).cast("date") for d in dates)).cast("array<date>")
    return batches.withColumn("dt", F.explode(days)).select(
        "dt", (F.unix_date("dt") * F.lit(BATCHES_PER_DATE) + F.col("batch_id")).alias("batch_id"), "coins"
    )


def fetch_snapshots(
    batches: DataFrame,
    endpoint: FeedEndpoint,
    transport: Transport = http_transport,
    sleep: Callable[[float], None] = time.sleep,
    policy: FetchPolicy = FetchPolicy(),
    parallel: int = 8,
) -> DataFrame:
    """Fetch every batch (batch_id, coins) on the executors; one payload row per batch.

    Up to ``parallel`` requests are under way at once.  A ``dt`` column files the
    responses under that date, else they get today's.  A column ``answers``, an
    array of (status, text, retry_after), is served in place of the transport.

    A batch that fails for good gives a row with NULL body and the (redacted)
    error, so one bad batch does not hide the others; check the ``error``
    column before landing.  Materialise the result once (for example by
    landing it) before using it twice, or each action fetches again.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for batch in frame.to_dict("records"):
                coins = list(batch["coins"]) if batch["coins"] is not None else []
                row = {"dt": batch["dt"], "batch_id": int(batch["batch_id"]), "mode": "api", "coins": coins}
                served = saved_transport(batch["answers"]) if "answers" in batch else transport
                try:
                    got = fetch_batch(coins, endpoint, served, sleep, policy)
                    row.update(
                        requested_at_utc=got["requested_at_utc"],
                        status_code=got["status_code"],
                        url=got["url"],
                        attempts=got["attempts"],
                        body=got["body"],
                        error=None,
                    )
                except (FetchError, ValueError) as err:
                    row.update(
                        requested_at_utc=datetime.now(timezone.utc),
                        status_code=429 if isinstance(err, RateLimitedError) else None,
                        url=redact(endpoint.url(coins), endpoint.api_key) if coins else None,
                        attempts=None,
                        body=None,
                        error=redact(str(err), endpoint.api_key),
                    )
                out.append(row)
            yield pd.DataFrame(
                out,
                columns=[
                    "dt", "batch_id", "mode", "requested_at_utc", "status_code", "url", "coins", "attempts", "body",
                    "error",
                ],
            )

    if "dt" not in batches.columns:
        batches = batches.withColumn("dt", F.current_date())
    # A fixed number of tasks: adaptive execution would merge these small rows into one.
    return batches.repartition(parallel).mapInPandas(run, FETCH_SCHEMA)


def _load_callable(path: str):
    """Import ``module:attribute``."""
    import importlib

    module, _, attr = path.partition(":")
    return getattr(importlib.import_module(module), attr)


try:
    from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
except ImportError:  # Spark builds without the Python data source API
    DataSource = None

if DataSource is not None:

    class IdBatch(InputPartition):
        def __init__(self, batch_id: int, coins: list[str]):
            self.batch_id, self.coins = batch_id, coins

    class FeedReader(DataSourceReader):
        def __init__(self, options: dict):
            self.options = options

        def partitions(self):
            ids = [i for i in self.options.get("ids", "").split(",") if i]
            if not ids:
                raise ValueError("no ids to fetch")
            size = int(self.options.get("batch_size", "250"))
            return [IdBatch(n, ids[i : i + size]) for n, i in enumerate(range(0, len(ids), size))]

        def read(self, partition: IdBatch):
            o = self.options
            endpoint = FeedEndpoint(
                base_url=o.get("url", FeedEndpoint.base_url),
                vs_currency=o.get("vs_currency", "usd"),
                api_key=o.get("api_key", ""),
            )
            policy = FetchPolicy(
                attempts=int(o.get("attempts", "3")),
                backoff_seconds=float(o.get("backoff_seconds", "2.0")),
                timeout_seconds=float(o.get("timeout_seconds", "30.0")),
            )
            transport = _load_callable(o["transport"]) if "transport" in o else http_transport
            try:
                got = fetch_batch(partition.coins, endpoint, transport, time.sleep, policy)
                yield (got["requested_at_utc"].date(), partition.batch_id, "api", got["requested_at_utc"], got["status_code"], got["url"],
                       partition.coins, got["attempts"], got["body"], None)
            except (FetchError, ValueError) as err:
                now = datetime.now(timezone.utc)
                yield (now.date(), partition.batch_id, "api", now, 429 if isinstance(err, RateLimitedError) else None,
                       redact(endpoint.url(partition.coins), endpoint.api_key), partition.coins, None, None,
                       redact(str(err), endpoint.api_key))

    class FeedDataSource(DataSource):
        """``spark.read.format("coin_feed")``: one input partition, so one request, per id batch.

        Options: ``ids`` (comma-separated), ``batch_size``, ``url``,
        ``vs_currency``, ``api_key``, ``attempts``, ``backoff_seconds``,
        ``timeout_seconds`` and ``transport`` (``module:function`` of a
        transport, for offline runs).  Rows have the same columns as
        :func:`fetch_snapshots`.  For id lists held in a table, prefer
        :func:`fetch_snapshots`, which never brings the ids to the driver.
        """

        @classmethod
        def name(cls):
            return "coin_feed"

        def schema(self):
            return FETCH_SCHEMA

        def reader(self, schema):
            return FeedReader(self.options)


def register_feed_source(spark) -> None:
    """Make ``spark.read.format("coin_feed")`` available in this session."""
    if DataSource is None:
        raise RuntimeError("this Spark build has no Python data source API")
    spark.dataSource.register(FeedDataSource)
