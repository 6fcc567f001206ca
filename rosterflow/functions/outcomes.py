"""Classify delivery outcomes from HTTP responses and transport errors."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SUCCESS = "success"
FAILED = "failed"
# Legacy result files use "failure" instead of "failed".
FAILURE_LABELS = (FAILED, "failure")


def attempt_failed() -> Column:
    """Check ``error_text`` and ``http_status`` for a transport error, a missing response or a 4xx/5xx response."""
    code = F.col("http_status")
    return F.col("error_text").isNotNull() | code.isNull() | code.between(400, 599)


def attempt_status() -> Column:
    """Label the attempt as ``success`` or ``failed``."""
    return F.when(attempt_failed(), FAILED).otherwise(SUCCESS)


def format_status_code() -> Column:
    """Format ``status_code`` for a result file: just the HTTP code on success, otherwise an error description."""
    code = F.col("http_status")
    error_label = F.when(code.between(400, 499), "request refused").when(
        code.between(500, 599), "endpoint error"
    )
    return F.coalesce("error_text", F.concat_ws(" ", code.cast("string"), error_label))


def extract_http_code(status_code: Column) -> Column:
    """Extract the leading three-digit HTTP code from ``status_code``, or return null if there is none."""
    return F.when(
        status_code.rlike(r"\A[0-9]{3}(?: |\z)"), F.substring(status_code, 1, 3)
    )


def failure_reason(status_code: Column) -> Column:
    """Classify a failed delivery's ``status_code`` as ``unknown``, ``http_<code>``, ``timeout`` or ``transport``."""
    return F.coalesce(
        F.when(status_code.isNull() | (status_code == ""), "unknown"),
        F.concat(F.lit("http_"), extract_http_code(status_code)),
        F.when(status_code.rlike("(?i)timed out"), "timeout").otherwise("transport"),
    )
