"""Declared schemas of the staging and star tables.

Each table has one spec: its columns in declared order, the columns that must
not be null, its declared key, and the layout used when it is stored (the
column it is co-located on, if any, and the column it is sorted by).
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import types as T

# Bare NUMERIC columns hold whole numbers: 18 digits, scale 0.
NUMERIC = T.DecimalType(18, 0)
# Longest text, in UTF-8 bytes, that a VARCHAR column accepts on load.
MAX_VARCHAR_BYTES = 256


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    required: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    distribute_by: str | None = None
    sort_by: str | None = None
    extra: dict = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def with_scale(spec: TableSpec, scale: int) -> TableSpec:
    """The same table with ``scale`` fraction digits in its numeric columns."""
    fields = [T.StructField(f.name, T.DecimalType(18, scale) if f.dataType == NUMERIC else f.dataType) for f in spec.schema.fields]
    return replace(spec, schema=T.StructType(fields))


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


S, I, L, TS = T.StringType(), T.IntegerType(), T.LongType(), T.TimestampNTZType()

STAGING_EVENTS = TableSpec(
    "staging_events",
    _struct(
        ("artist", S), ("auth", S), ("firstName", S), ("gender", S),
        ("itemInSession", I), ("lastName", S), ("length", NUMERIC), ("level", S),
        ("location", S), ("method", S), ("page", S), ("registration", NUMERIC),
        ("sessionId", I), ("song", S), ("status", I), ("ts", L),
        ("userAgent", S), ("userId", I),
    ),
)

STAGING_SONGS = TableSpec(
    "staging_songs",
    _struct(
        ("num_songs", I), ("artist_id", S), ("artist_latitude", NUMERIC),
        ("artist_longitude", NUMERIC), ("artist_location", S), ("artist_name", S),
        ("song_id", S), ("title", S), ("duration", NUMERIC), ("year", I),
    ),
)

SONGPLAYS = TableSpec(
    "songplays",
    _struct(
        ("songplay_id", L), ("start_time", TS), ("user_id", I), ("level", S),
        ("song_id", S), ("artist_id", S), ("session_id", I), ("location", S),
        ("user_agent", S),
    ),
    required=("songplay_id", "start_time", "user_id", "song_id", "artist_id"),
    key=("songplay_id",),
    distribute_by="start_time",
    sort_by="start_time",
)

USERS = TableSpec(
    "users",
    _struct(("user_id", I), ("first_name", S), ("last_name", S), ("gender", S), ("level", S)),
    required=("user_id",),
    key=("user_id",),
    sort_by="user_id",
)

SONGS = TableSpec(
    "songs",
    _struct(("song_id", S), ("title", S), ("artist_id", S), ("year", I), ("duration", NUMERIC)),
    required=("song_id",),
    key=("song_id",),
    sort_by="song_id",
)

ARTISTS = TableSpec(
    "artists",
    _struct(("artist_id", S), ("name", S), ("location", S), ("latitude", NUMERIC), ("longitude", NUMERIC)),
    required=("artist_id",),
    key=("artist_id",),
    sort_by="artist_id",
)

TIME = TableSpec(
    "time",
    _struct(
        ("start_time", TS), ("hour", I), ("day", I), ("week", I),
        ("month", I), ("year", I), ("weekday", I),
    ),
    required=("start_time",),
    key=("start_time",),
    distribute_by="start_time",
    sort_by="start_time",
)

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
ALL_TABLES = STAGING_TABLES + STAR_TABLES
SPECS = {t.name: t for t in ALL_TABLES}

# The eight columns that identify a distinct fact row, in id order.
SONGPLAY_KEY = (
    "start_time", "user_id", "level", "song_id", "artist_id",
    "session_id", "location", "user_agent",
)

# Columns of the landed activity log, in the order of the staging events schema.
LOG_COLUMNS = tuple(STAGING_EVENTS.columns)

# Landed activity log: JSON key names kept, values in their landed types.
LANDED_LOG = _struct(
    ("artist", S), ("auth", S), ("firstName", S), ("gender", S),
    ("itemInSession", L), ("lastName", S), ("length", T.DoubleType()), ("level", S),
    ("location", S), ("method", S), ("page", S), ("registration", T.DoubleType()),
    ("sessionId", L), ("song", S), ("status", L), ("ts", L),
    ("userAgent", S), ("userId", S), ("source_file", S),
)

# Landed song catalog, values in their landed types.
LANDED_SONGS = _struct(
    ("num_songs", L), ("artist_id", S), ("artist_latitude", T.DoubleType()),
    ("artist_longitude", T.DoubleType()), ("artist_location", S), ("artist_name", S),
    ("song_id", S), ("title", S), ("duration", T.DoubleType()), ("year", L),
    ("source_file", S),
)
