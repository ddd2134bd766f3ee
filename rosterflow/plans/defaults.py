"""Default job parameters, taken from the example deployment."""

from datetime import UTC, datetime

SCOPE = "example.org"
REQUESTER = "admin@example.org"
DIRECTORY_URL = "https://directory.example.net/feeds"
SYNCED_GROUPS = (1, 2)

# Jobs never read the wall clock, so reruns are deterministic.
WATERMARK = datetime(2024, 1, 28, tzinfo=UTC)
NOW = datetime(2024, 2, 1, tzinfo=UTC)
