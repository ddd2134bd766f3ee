"""Connectors that send requests from a Spark task to an external directory.

A connector is called without arguments on the executor, and only when there is a request to send. It returns a
context manager that yields a function from :class:`Request` to :class:`Response`.
"""

import json
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, closing, contextmanager
from dataclasses import dataclass
from http.client import HTTPConnection, HTTPException, HTTPSConnection
from itertools import count
from typing import NamedTuple
from urllib.parse import urljoin, urlsplit
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from rosterflow.storage.files import SharedFolder

_REDIRECTS = (301, 302, 303, 307, 308)


class Request(NamedTuple):
    """A request to the directory. Each contact's requests are sent in ascending ``wave`` order."""

    request_key: str
    queue_id: int
    contact_id: int
    wave: int
    method: str
    url: str
    body: str | None


class Response(NamedTuple):
    """A response from the directory. If none was received, ``status`` is None and ``body`` holds the error."""

    status: int | None
    body: str | None = None


Send = Callable[[Request], Response]
Connector = Callable[[], AbstractContextManager[Send]]


class RecordingConnector:
    """Writes requests to a shared folder instead of sending them, for dry runs and file-based delivery."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._uri = SharedFolder(spark, folder).create()

    @contextmanager
    def __call__(self) -> Iterator[Send]:
        fs, folder = FileSystem.from_uri(self._uri)
        connection_id = uuid4().hex
        receipt_counter = count(1)

        def send(request: Request) -> Response:
            record = {
                **request._asdict(),
                "connection": connection_id,
                "receipt_no": next(receipt_counter),
            }
            stream.write(json.dumps(record).encode() + b"\n")
            return Response(202)

        # Spark ignores files with a leading underscore, so a failed task never exposes a partial file.
        with fs.open_output_stream(
            f"{folder}/_{connection_id}", buffer_size=1 << 20
        ) as stream:
            yield send
        fs.move(f"{folder}/_{connection_id}", f"{folder}/{connection_id}.json")

    def receipts(self, spark: SparkSession) -> DataFrame:
        """Read all recorded requests, including duplicates. ``receipt_no`` orders them within a ``connection``."""
        return spark.read.json(
            self._folder,
            "request_key string, queue_id bigint, contact_id bigint, wave bigint, method string, url string, "
            "body string, connection string, receipt_no bigint",
        )


@dataclass(frozen=True)
class HttpsConnector:
    """Sends requests to a single host over HTTPS, using one keep-alive connection per task.

    ``authorize`` returns the auth headers for a request's method and URL. It runs on the executor, so secrets
    can be read there instead of being serialized with the job. Redirects are followed with the same method and
    body, but never to another host, to avoid leaking credentials.
    """

    host: str
    authorize: Callable[[str, str], Mapping[str, str]]
    timeout_seconds: float = 10
    max_redirects: int = 5
    open_connection: Callable[..., HTTPConnection] = HTTPSConnection

    @contextmanager
    def __call__(self) -> Iterator[Send]:
        with closing(
            self.open_connection(self.host, timeout=self.timeout_seconds)
        ) as connection:

            def send(request: Request) -> Response:
                try:
                    return self._exchange(connection, request)
                except (OSError, HTTPException, ValueError) as error:
                    connection.close()
                    return Response(None, repr(error))

            yield send

    def _exchange(self, connection: HTTPConnection, request: Request) -> Response:
        url = request.url
        body = request.body and request.body.encode()
        headers = {
            "Content-Type": "application/atom+xml",
            "Idempotency-Key": request.request_key,
        }
        if request.method in ("PUT", "DELETE"):
            headers["If-Match"] = "*"
        for _ in range(self.max_redirects + 1):
            parsed_url = urlsplit(url)
            if (parsed_url.scheme, parsed_url.netloc) != ("https", self.host):
                return Response(
                    None, f"not sent to {url}: the connector serves https://{self.host}"
                )
            target = parsed_url._replace(scheme="", netloc="", fragment="").geturl()
            connection.request(
                request.method,
                target,
                body,
                {**headers, **self.authorize(request.method, url)},
            )
            http_response = connection.getresponse()
            response = Response(
                http_response.status, http_response.read().decode(errors="replace")
            )
            if http_response.status not in _REDIRECTS or not http_response.getheader(
                "Location"
            ):
                break
            url = urljoin(url, http_response.getheader("Location"))
        return response
