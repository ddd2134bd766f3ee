"""Expressions that classify HTTP status codes. A null status means the request received no response."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from rosterflow.functions.text import ColumnOrName, as_column


def is_success(status: ColumnOrName = "status") -> Column:
    """Return whether the request succeeded (1xx or 2xx). Never null."""
    return as_column(status).isNotNull() & as_column(status).between(100, 299)


def is_rejected(status: ColumnOrName = "status") -> Column:
    """Return whether the request was rejected with a client error (4xx). Never null."""
    return as_column(status).isNotNull() & as_column(status).between(400, 499)


def is_unavailable(status: ColumnOrName = "status") -> Column:
    """Return whether the service failed (5xx) or did not respond; the request itself may be valid. Never null."""
    return as_column(status).isNull() | as_column(status).between(500, 599)


def status_class(status: ColumnOrName = "status") -> Column:
    """Classify the status as "success", "redirect" or "error", or as "none" if it is null or unknown."""
    status = as_column(status)
    return (
        when(is_success(status), "success")
        .when(status.between(300, 399), "redirect")
        .when(status.between(400, 599), "error")
        .otherwise("none")
    )
