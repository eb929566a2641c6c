"""Send points to a time-series database as line protocol, directly from the executors."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, closing, contextmanager
from dataclasses import dataclass, field
from http import client
from itertools import batched
from urllib.parse import urlencode, urlsplit

from pyspark.sql import DataFrame, Row

from tickloom.functions.line_protocol import fits_line_protocol, point_line

DEFAULT_BATCH_SIZE = 20

# Opens a connection and yields a function that sends lines, raising if they are not accepted.
Transport = Callable[[], AbstractContextManager[Callable[[str], None]]]


@dataclass(frozen=True)
class HttpWriteApi:
    """HTTP transport for the `/api/v2/write` endpoint. Connects lazily on the first write."""

    url: str
    organization: str
    bucket: str
    token: str = field(repr=False)
    timeout_seconds: float = 30.0

    @contextmanager
    def __call__(self) -> Iterator[Callable[[str], None]]:
        parsed_url = urlsplit(self.url)
        query = urlencode(
            {"org": self.organization, "bucket": self.bucket, "precision": "ns"}
        )
        target = f"{parsed_url.path.rstrip('/')}/api/v2/write?{query}"
        headers = {
            "Authorization": f"Token {self.token}",
            "Content-Type": "text/plain; charset=utf-8",
        }
        connection_cls = {
            "http": client.HTTPConnection,
            "https": client.HTTPSConnection,
        }[parsed_url.scheme]

        def post(lines: str) -> None:
            connection.request("POST", target, lines.encode(), headers)
            response = connection.getresponse()
            body = response.read()
            if response.status // 100 != 2:
                raise OSError(
                    f"{parsed_url.hostname} answered {response.status}: {body[:200]!r}"
                )

        with closing(
            connection_cls(parsed_url.netloc, timeout=self.timeout_seconds)
        ) as connection:
            yield post


@dataclass(frozen=True)
class PointSender:
    """Sends points in batches of `group_size`, opening the `transport` once per task.

    A retried task resends its points. This is idempotent because the database overwrites a point
    with the same series and timestamp.
    """

    transport: Transport
    group_size: int = DEFAULT_BATCH_SIZE

    def send(self, points: DataFrame) -> None:
        """Send points from each partition, skipping timestamps outside the line protocol range."""
        transport = self.transport
        batch_size = self.group_size

        def send_partition(rows: Iterator[Row]) -> None:
            with transport() as send:
                for batch in batched(rows, batch_size):
                    send("\n".join(line for (line,) in batch))

        lines = points.filter(fits_line_protocol("point_time")).select(point_line())
        lines.foreachPartition(send_partition)
