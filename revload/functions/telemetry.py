"""Parse the telemetry JSON attached to help desk tickets."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PRIORITIES = ("High", "Medium", "Low")
UNKNOWN_PRIORITY = "Unknown"
TELEMETRY_FIELDS = ("browser", "os", "priority")

_PRIORITY_PATTERN = r"""(?i)priority[ "':=]+(high|medium|low)(?![a-z])"""


def parse_telemetry(payload: Column | str) -> Column:
    """Parse top-level browser, os and priority into a struct; all null if not a JSON object."""
    return F.from_json(
        payload, ", ".join(f"{field} string" for field in TELEMETRY_FIELDS)
    )


def inspect_telemetry(payload: Column | str) -> Column:
    """Parse ``priority`` and a corrupt-record field for :func:`is_json_object` in one pass."""
    options = {"columnNameOfCorruptRecord": "unparsed"}
    return F.from_json(payload, "priority string, unparsed string", options)


def is_json_object(parsed: Column) -> Column:
    """Check whether the input to :func:`inspect_telemetry` was a JSON object; never null."""
    return parsed.isNotNull() & parsed["unparsed"].isNull()


def is_high_priority(priority: Column | str, default: bool = False) -> Column:
    """Check whether priority is "high" (case-insensitive, untrimmed); ``default`` if null."""
    return F.coalesce(F.upper(priority) == "HIGH", F.lit(default))


def priority_class(priority: Column | str) -> Column:
    """Map priority to High, Medium or Low (case-insensitive, untrimmed), otherwise Unknown."""
    return F.coalesce(_normalize_priority(priority), F.lit(UNKNOWN_PRIORITY))


def extract_priority(payload: Column | str) -> Column:
    """Extract the first priority from the raw payload by regex, even if it is not valid JSON."""
    return _normalize_priority(F.regexp_extract(payload, _PRIORITY_PATTERN, 1))


def _normalize_priority(priority: Column | str) -> Column:
    priority_map = F.create_map(
        *[F.lit(item) for name in PRIORITIES for item in (name.upper(), name)]
    )
    return F.try_element_at(priority_map, F.upper(priority))
