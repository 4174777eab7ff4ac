"""Session keys and race tags.

A session is stored under ``YEAR_EVENT_SESSION`` with the event's spaces
replaced by underscores and no other change; the race tag drops the session
part.  Raw exports carry the key only inside their path, as the folder between
``raw/`` and the file name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# folder between 'raw/' and the file name
SOURCE_FILE_PATTERN = r"(?:^|/)raw/(.+)/[^/]+$"


def key_from_path(path: Column | str) -> Column:
    """Session key of a raw export path such as ``raw/<key>/lap_times.csv``."""
    p = F.col(path) if isinstance(path, str) else path
    return F.nullif(F.regexp_extract(p, SOURCE_FILE_PATTERN, 1), F.lit(""))


def race_tag(year: Column | str, event_name: Column | str) -> Column:
    """``year_event`` with spaces in the event name as underscores."""
    y = F.col(year) if isinstance(year, str) else year
    e = F.col(event_name) if isinstance(event_name, str) else event_name
    return F.concat_ws("_", y.cast("string"), F.replace(e, F.lit(" "), F.lit("_")))


def session_key(year: Column | str, event_name: Column | str, session_name: Column | str) -> Column:
    """``year_event_session``: the storage key of one session."""
    s = F.col(session_name) if isinstance(session_name, str) else session_name
    return F.concat(race_tag(year, event_name), F.lit("_"), s)
