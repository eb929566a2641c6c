"""Deployment settings, read from environment variables prefixed with `TICKLOOM_`.

Every external service is optional and falls back to a directory under `home`. Secrets are excluded
from `repr`, so settings are safe to log.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import timedelta
from urllib.parse import quote

from tickloom.functions.times import parse_duration
from tickloom.jobs.archive import TARGET_FILE_BYTES
from tickloom.schemas import TOPIC, get_default_measurement
from tickloom.sinks.collection import Collection, DatabaseCollection, FolderCollection
from tickloom.sinks.point_sender import DEFAULT_BATCH_SIZE, HttpWriteApi, PointSender
from tickloom.sources.polls import PollRecords, PollSnapshots, PollSource
from tickloom.sources.topic import FolderTopic, KafkaTopic, KeyPartitioner, Topic
from tickloom.streaming.timely import ALLOWED_LATENESS

PREFIX = "TICKLOOM_"


class SettingError(ValueError):
    """Raised when a setting is missing or invalid."""


@dataclass(frozen=True)
class ObjectStore:
    """Connection settings for an S3-compatible store. Requires `hadoop-aws` on the classpath."""

    endpoint: str
    access_key: str = field(repr=False)
    secret_key: str = field(repr=False)

    @classmethod
    def from_env(cls, environment: Mapping[str, str]) -> "ObjectStore | None":
        """Load the store settings from the environment, or return None if no endpoint is set."""
        env = _Environment(environment)
        if not (endpoint := env.get("S3_ENDPOINT")):
            return None
        return cls(endpoint, env.require("S3_ACCESS_KEY"), env.require("S3_SECRET_KEY"))

    def spark_settings(self) -> dict[str, str]:
        """Return the Spark config a new session needs to access `s3a://` paths in this store."""
        options = {
            "endpoint": self.endpoint,
            "access.key": self.access_key,
            "secret.key": self.secret_key,
            "aws.credentials.provider": "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider",
            "path.style.access": "true",
            "connection.ssl.enabled": str(
                not self.endpoint.startswith("http://")
            ).lower(),
        }
        return {f"spark.hadoop.fs.s3a.{name}": value for name, value in options.items()}


@dataclass(frozen=True)
class Settings:
    """Storage paths, service connections and job options for a deployment."""

    home: str
    checkpoints: str | None
    interval: timedelta | None
    object_store: ObjectStore | None
    topic: Topic
    polls: PollSource
    lateness: timedelta
    reports_path: str
    lines_path: str
    measurement: str
    retention: timedelta | None
    sender: PointSender | None
    skip_failed_writes: bool
    collection: Collection
    compacted_file_bytes: int

    @classmethod
    def from_env(cls, environment: Mapping[str, str]) -> "Settings":
        """Load all settings. Raises `SettingError` naming the first missing or invalid variable."""
        env = _Environment(environment)
        bucket = env.get("S3_BUCKET")
        home = env.get("HOME", f"s3a://{bucket}") if bucket else env.require("HOME")
        topic = _build_topic(env, home)
        return cls(
            home=home,
            checkpoints=env.get("CHECKPOINTS"),
            interval=env.get("INTERVAL", parse=parse_duration),
            object_store=ObjectStore.from_env(environment),
            topic=topic,
            polls=_polls(env, home),
            lateness=env.get("LATENESS", ALLOWED_LATENESS, parse_duration),
            reports_path=env.get("REPORTS_PATH", f"{home}/delivery-reports"),
            lines_path=env.get("LINES_PATH", f"{home}/line-protocol"),
            measurement=env.get("MEASUREMENT", get_default_measurement(topic.name)),
            retention=env.get("RETENTION", parse=parse_duration),
            sender=_sender(env),
            skip_failed_writes=env.choice("ON_WRITE_ERROR", "stop", "log") == "log",
            collection=_build_collection(env, home),
            compacted_file_bytes=env.get(
                "COMPACTED_FILE_BYTES", TARGET_FILE_BYTES, _parse_positive_int
            ),
        )

    @property
    def compacted_path(self) -> str:
        return f"{self.home}/compacted"

    def sibling_topic(self, suffix: str) -> Topic:
        """Return a suffixed topic on the same backend as the main topic, for bulk loads."""
        topic = replace(self.topic, name=f"{self.topic.name}-{suffix}")
        if isinstance(topic, FolderTopic):
            return replace(topic, path=f"{topic.path}-{suffix}", keyed=None)
        return topic

    def sibling_collection(self, suffix: str) -> Collection:
        """Return a suffixed collection on the same backend as the main collection."""
        if isinstance(self.collection, FolderCollection):
            return FolderCollection(f"{self.collection.path}_{suffix}")
        return replace(self.collection, name=f"{self.collection.name}_{suffix}")


@dataclass(frozen=True)
class _Environment:
    variables: Mapping[str, str] = field(repr=False)

    def get(self, name: str, default=None, parse: Callable = str):
        if not (raw_value := self.variables.get(PREFIX + name)):
            return default
        try:
            return parse(raw_value)
        except ValueError as error:
            raise SettingError(f"{PREFIX}{name}: {error}") from None

    def require(self, name: str) -> str:
        if (value := self.get(name)) is None:
            raise SettingError(f"{PREFIX}{name} must be set")
        return value

    def choice(self, name: str, *allowed: str) -> str:
        """Return a setting validated against `allowed`, defaulting to the first allowed value."""
        if (value := self.get(name, allowed[0])) not in allowed:
            raise SettingError(f"{PREFIX}{name} must be {' or '.join(allowed)}")
        return value


def _parse_positive_int(text: str) -> int:
    if (number := int(text)) < 1:
        raise ValueError("must be above zero")
    return number


def _build_topic(env: _Environment, home: str) -> Topic:
    name = env.get("TOPIC", TOPIC)
    batch_limit = env.get("BATCH_LIMIT", parse=_parse_positive_int)
    if servers := env.get("KAFKA_SERVERS"):
        return KafkaTopic(
            servers, name, env.get("STARTING_OFFSETS", "latest"), batch_limit
        )
    partitioner = KeyPartitioner(
        env.get("TOPIC_PARTITIONS", KeyPartitioner.count, _parse_positive_int),
        env.get("MAX_KEY_BYTES", parse=_parse_positive_int),
        env.choice("NULL_KEYS", "accept", "refuse") == "refuse",
    )
    return FolderTopic(
        env.get("TOPIC_PATH", f"{home}/topic"), name, batch_limit, partitioner
    )


def _polls(env: _Environment, home: str) -> PollSource:
    path = env.get("POLLS_PATH", f"{home}/polls")
    file_format = env.choice("POLLS_FORMAT", "parquet", "json", "snapshots")
    batch_limit = env.get("POLLS_BATCH_LIMIT", parse=_parse_positive_int)
    if file_format == "snapshots":
        return PollSnapshots(path, batch_limit)
    return PollRecords(path, file_format, batch_limit)


def _sender(env: _Environment) -> PointSender | None:
    if not (url := env.get("POINTS_URL")):
        return None
    if not url.startswith(("http://", "https://")):
        raise SettingError(f"{PREFIX}POINTS_URL must start with http:// or https://")
    api = HttpWriteApi(
        url, *map(env.require, ("POINTS_ORG", "POINTS_BUCKET", "POINTS_TOKEN"))
    )
    return PointSender(
        api, env.get("POINTS_GROUP_SIZE", DEFAULT_BATCH_SIZE, _parse_positive_int)
    )


def _build_collection(env: _Environment, home: str) -> Collection:
    name = env.get("DOCS_COLLECTION", "quotes")
    if not (host := env.get("DOCS_HOST")):
        return FolderCollection(f"{home}/collections/{name}")
    credentials = ":".join(
        quote(env.require(key), safe="") for key in ("DOCS_USER", "DOCS_PASSWORD")
    )
    port = env.get("DOCS_PORT", 27017, _parse_positive_int)
    uri = f"mongodb://{credentials}@{host}:{port}/?authSource=admin"
    return DatabaseCollection(uri, env.require("DOCS_DATABASE"), name)
