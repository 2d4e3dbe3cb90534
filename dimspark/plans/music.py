"""Music streaming: staging, the five-table star, and clickstream analytics.

Inputs are song records (`song_files`) and the app event log
(`listen_events`).  A play is an event whose page is 'NextSong'.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimspark.functions.keys import int_id, md5_key, trim_ws
from dimspark.functions.time import epoch_ms_to_ts, weekday_label
from dimspark.operators.dedup import first_per_key, latest_per_key, once_per
from dimspark.operators.loading import sink_parquet
from dimspark.operators.ordering import top_k, top_with_ties
from dimspark.operators.sequences import running_sum
from dimspark.session import run_dir, utc
from dimspark.sources.files import scan_json_any_case
from dimspark.sources.tables import SCHEMAS, Tables

PLAY_PAGE = "NextSong"
HOME_PAGE = "Home"
DOWNGRADE_PAGE = "Submit Downgrade"

EVENT_COLUMNS = [f.split(" ")[0] for f in SCHEMAS["listen_events"].split(", ")]


def plays_of(events: DataFrame) -> DataFrame:
    """Events that are song plays."""
    return events.filter(F.col("page") == PLAY_PAGE)


def known_user(c: str = "userId") -> Column:
    """The event has a user: the id is not empty after trimming."""
    return F.coalesce(trim_ws(c) != "", F.lit(False))


# ---------------------------------------------------------------------------
# Staging.

STAGING_COLUMNS = {
    # staging column: (source key, type)
    "artist": ("artist", "string"),
    "auth": ("auth", "string"),
    "first_name": ("firstName", "string"),
    "gender": ("gender", "string"),
    "item_in_session": ("itemInSession", "int"),
    "last_name": ("lastName", "string"),
    "length": ("length", "double"),
    "level": ("level", "string"),
    "location": ("location", "string"),
    "method": ("method", "string"),
    "page": ("page", "string"),
    "registration": ("registration", "double"),
    "session_id": ("sessionId", "bigint"),
    "song": ("song", "string"),
    "status": ("status", "int"),
    "ts": ("ts", "bigint"),
    "user_agent": ("userAgent", "string"),
}


def stage_events(events: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """Conform raw events to the typed staging table.

    Source columns are matched by name ignoring letter case (Spark resolves
    names case-insensitively), values are converted with `try_cast`, so a bad
    value becomes null and never fails the load.  `extra` columns of the raw
    events are kept beside the typed ones.
    """
    cols = {c.lower(): c for c in events.columns}
    out = []
    for name, (key, typ) in STAGING_COLUMNS.items():
        src = cols.get(key.lower())
        out.append((F.col(f"`{src}`").try_cast(typ) if src else F.lit(None).cast(typ)).alias(name))
        if name == "ts":
            out.append(epoch_ms_to_ts(F.col(f"`{src}`").try_cast("bigint")).alias("start_time") if src else F.lit(None).cast("timestamp_ntz").alias("start_time"))
    uid = cols.get("userid")
    out.append((int_id(F.col(f"`{uid}`").cast("string")) if uid else F.lit(None).cast("bigint")).alias("user_id"))
    return events.select(*out, *extra)


def stage_json_events(spark: SparkSession, path: str) -> DataFrame:
    """Stage JSON-lines event files whose keys may differ from the expected names in case.

    See `scan_json_any_case` for how keys match.
    """
    return stage_events(scan_json_any_case(spark, path, SCHEMAS["listen_events"]))


def stage_music_files(spark: SparkSession, events: str, songs: str, out: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Replace both staging tables from folders of JSON files; return events and song records as stored."""
    utc(spark)
    root = out or run_dir(spark, "music_file_staging")
    sink_parquet(stage_json_events(spark, events), f"{root}/staging_events")
    sink_parquet(scan_json_any_case(spark, songs, SCHEMAS["song_files"]), f"{root}/staging_songs")
    return spark.read.parquet(f"{root}/staging_events"), spark.read.parquet(f"{root}/staging_songs")


def event_staging(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Replace the events staging table with every event row conformed; return the stored table."""
    utc(spark)
    path = out or f"{run_dir(spark, 'event_staging')}/staging_events"
    sink_parquet(stage_events(Tables(spark, data_dir).listen_events), path)
    return spark.read.parquet(path)


EVENT_STAGING_SQL = """
SELECT artist, auth, firstName AS first_name, gender, itemInSession AS item_in_session, lastName AS last_name,
       length, level, location, method, page, registration, sessionId AS session_id, song, status, ts,
       make_timestamp(ts * 1000) AS start_time, userAgent AS user_agent,
       TRY_CAST(trim(userId, ' \t\n\r' || chr(11) || chr(12)) AS BIGINT) AS user_id
FROM listen_events
"""


# ---------------------------------------------------------------------------
# Dimensions.


def dim_songs(songs: DataFrame) -> DataFrame:
    """One row per song id; all values from one record; duration to 5 decimals."""
    one = first_per_key(songs, ["song_id"], ["title", "artist_id", "year", "duration"], payload=[])
    return one.select(
        "song_id", "title", "artist_id", "year", F.round("duration", 5).try_cast("decimal(9,5)").alias("duration")
    )


def dim_artists(songs: DataFrame) -> DataFrame:
    """One row per artist id, from the artist's record with the smallest song id."""
    one = first_per_key(
        songs,
        ["artist_id"],
        ["song_id", "artist_name", "artist_location"],
        payload=["artist_latitude", "artist_longitude"],
    )
    return one.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.round("artist_latitude", 5).try_cast("decimal(8,5)").alias("latitude"),
        F.round("artist_longitude", 5).try_cast("decimal(8,5)").alias("longitude"),
    )


def user_plays(events: DataFrame) -> DataFrame:
    """Plays with a usable integer user id."""
    return plays_of(events).withColumn("user_id", int_id("userId")).filter(F.col("user_id").isNotNull())


def dim_users(events: DataFrame) -> DataFrame:
    """One row per user with a play, from the latest play (ties: greatest level, then names, gender)."""
    latest = latest_per_key(
        user_plays(events), ["user_id"], ["ts", "level", "firstName", "lastName", "gender"], payload=[]
    )
    return latest.select(
        "user_id",
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
    )


def user_level_pairs_of(events: DataFrame) -> DataFrame:
    """Distinct (user, names, gender, level) over plays: keeps level history."""
    return (
        user_plays(events)
        .select(
            "user_id",
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender",
            "level",
        )
        .distinct()
    )


def dim_time(start_times: DataFrame) -> DataFrame:
    """One row per distinct start_time with its UTC calendar parts."""
    t = start_times.select("start_time").distinct()
    return t.select(
        "start_time",
        F.hour("start_time").alias("hour"),
        F.dayofmonth("start_time").alias("day"),
        F.weekofyear("start_time").alias("week"),
        F.month("start_time").alias("month"),
        F.year("start_time").alias("year"),
        weekday_label("start_time").alias("weekday"),
    )


def song_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The songs dimension of a table folder."""
    return dim_songs(Tables(spark, data_dir).song_files)


def artist_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The artists dimension of a table folder."""
    return dim_artists(Tables(spark, data_dir).song_files)


def user_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users dimension of a table folder."""
    return dim_users(Tables(spark, data_dir).listen_events)


def user_level_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (user, names, gender, level) combination seen on plays."""
    return user_level_pairs_of(Tables(spark, data_dir).listen_events)


def time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time dimension of a table folder's plays."""
    utc(spark)
    plays = plays_of(Tables(spark, data_dir).listen_events)
    return dim_time(plays.select(epoch_ms_to_ts("ts").alias("start_time")))


SONG_DIMENSION_SQL = """
SELECT song_id, title, artist_id, year, round(duration, 5)::DECIMAL(9,5) AS duration FROM song_files
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY title, artist_id, year, duration) = 1
"""

ARTIST_DIMENSION_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location,
       round(artist_latitude, 5)::DECIMAL(8,5) AS latitude, round(artist_longitude, 5)::DECIMAL(8,5) AS longitude
FROM song_files
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY song_id, artist_name, artist_location,
                                                          artist_latitude NULLS FIRST, artist_longitude NULLS FIRST) = 1
"""

PLAYS_SQL = """
WITH plays AS (SELECT *, TRY_CAST(trim(userId, ' \t\n\r' || chr(11) || chr(12)) AS BIGINT) AS user_id
               FROM listen_events WHERE page = 'NextSong')
"""

USER_DIMENSION_SQL = PLAYS_SQL + """
SELECT user_id, firstName AS first_name, lastName AS last_name, gender, level FROM plays WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, level DESC NULLS LAST, firstName DESC NULLS LAST,
                                                          lastName DESC NULLS LAST, gender DESC NULLS LAST) = 1
"""

USER_LEVEL_PAIRS_SQL = PLAYS_SQL + """
SELECT DISTINCT user_id, firstName AS first_name, lastName AS last_name, gender, level FROM plays WHERE user_id IS NOT NULL
"""

TIME_DIMENSION_SQL = """
SELECT DISTINCT make_timestamp(ts * 1000) AS start_time, hour(make_timestamp(ts * 1000))::INT AS hour,
       day(make_timestamp(ts * 1000))::INT AS day, weekofyear(make_timestamp(ts * 1000))::INT AS week,
       month(make_timestamp(ts * 1000))::INT AS month, year(make_timestamp(ts * 1000))::INT AS year,
       dayname(make_timestamp(ts * 1000)) AS weekday
FROM listen_events WHERE page = 'NextSong'
"""


# ---------------------------------------------------------------------------
# The songplays fact.

FACT_COLUMNS = ["songplay_id", "start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"]


def distinct_plays(events: DataFrame) -> DataFrame:
    """Plays with rows identical in every column kept once."""
    return plays_of(events).select(*EVENT_COLUMNS).distinct()


def play_digest() -> Column:
    """32 bytes that tell plays apart by all their columns, nulls included."""
    return F.unhex(F.sha2(F.to_json(F.struct(*EVENT_COLUMNS), {"ignoreNullFields": "false"}), 256))


def digested_plays(events: DataFrame) -> DataFrame:
    """Distinct plays with their `play_digest` as `_digest`.

    They are dealt by the digest, so comparing them with stored digests moves no play again."""
    return once_per(plays_of(events).select(*EVENT_COLUMNS, play_digest().alias("_digest")), ["_digest"])


def song_lookup(songs: DataFrame, match: str = "exact") -> DataFrame:
    """Song records reduced to one (song_id, artist_id) per match key: the smallest song id.

    match='exact' keys on (title, artist_name, duration); 'duration' keys on
    (title, artist_name, whole seconds of duration); 'all' keys on (title,
    artist_name) and keeps every distinct (song_id, artist_id), so a play
    matching several songs fans out to one row each.  Reducing first means the
    exact and duration joins never fan plays out, however often a song is
    delivered.
    """
    if match == "all":
        return songs.select(
            F.col("title").alias("_title"), F.col("artist_name").alias("_artist"), F.lit(0.0).alias("_len"),
            "song_id", "artist_id",
        ).distinct()
    if match == "exact":
        key = F.col("duration")
    elif match == "duration":
        key = F.floor("duration")
    else:
        raise ValueError(f"unknown match {match!r}")
    reduced = songs.select(
        F.col("title").alias("_title"), F.col("artist_name").alias("_artist"), key.alias("_len"), "song_id", "artist_id"
    )
    return first_per_key(reduced, ["_title", "_artist", "_len"], ["song_id", "artist_id"], payload=[])


def lookup_songs(plays: DataFrame, songs: DataFrame, match: str = "exact") -> DataFrame:
    """Add song_id and artist_id to plays; unmatched plays keep nulls."""
    lk = song_lookup(songs, match)
    length = {"exact": F.col("length"), "duration": F.floor("length"), "all": F.lit(0.0)}[match]
    cond = (F.col("song") == F.col("_title")) & (F.col("artist") == F.col("_artist")) & (length == F.col("_len"))
    return plays.join(lk, cond, "left").drop("_title", "_artist", "_len")


def fact_columns(matched: DataFrame, songplay_id: Column) -> DataFrame:
    """The songplay fact columns of looked-up plays."""
    return matched.select(
        songplay_id.alias("songplay_id"),
        epoch_ms_to_ts("ts").alias("start_time"),
        int_id("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )


def fact_songplays(events: DataFrame, songs: DataFrame, match: str = "exact") -> DataFrame:
    """One row per distinct play with looked-up song and artist ids.

    songplay_id is unique within one build (monotonically increasing ids need
    no global numbering pass).
    """
    matched = lookup_songs(distinct_plays(events), songs, match)
    return fact_columns(matched, F.monotonically_increasing_id())


def songplay_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The songplays fact with exact song lookups."""
    utc(spark)
    t = Tables(spark, data_dir)
    return fact_songplays(t.listen_events, t.song_files)


def songplay_duration_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songplays looked up by title, artist and whole seconds of length."""
    utc(spark)
    t = Tables(spark, data_dir)
    return fact_songplays(t.listen_events, t.song_files, match="duration")


def songplay_hash_key(df: DataFrame) -> Column:
    """MD5 of the session id followed by the play time cut to whole seconds."""
    return md5_key(
        F.col("sessionId").cast("string"), F.date_format(epoch_ms_to_ts("ts", precision="s"), "yyyy-MM-dd HH:mm:ss")
    )


def songplay_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed songplay keys shared by more than one distinct play."""
    utc(spark)
    plays = distinct_plays(Tables(spark, data_dir).listen_events)
    keyed = plays.select(songplay_hash_key(plays).alias("songplay_id"))
    return keyed.groupBy("songplay_id").agg(F.count(F.lit(1)).alias("plays")).filter(F.col("plays") > 1)


def unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played (artist, song) pairs that no song record describes, with play counts."""
    t = Tables(spark, data_dir)
    keys = t.song_files.select(F.col("title").alias("song"), F.col("artist_name").alias("artist")).distinct()
    missing = plays_of(t.listen_events).join(keys, ["artist", "song"], "left_anti")
    return missing.groupBy("artist", "song").agg(F.count(F.lit(1)).alias("plays"))


FACT_SQL = """
WITH plays AS (SELECT DISTINCT * FROM listen_events WHERE page = 'NextSong'),
lk AS (SELECT title, artist_name, {key} AS len, min(song_id) AS song_id,
              arg_min(artist_id, song_id) AS artist_id FROM song_files GROUP BY 1, 2, 3)
SELECT make_timestamp(p.ts * 1000) AS start_time,
       TRY_CAST(trim(p.userId, ' \t\n\r' || chr(11) || chr(12)) AS BIGINT) AS user_id, p.level,
       lk.song_id, lk.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM plays p LEFT JOIN lk ON p.song = lk.title AND p.artist = lk.artist_name AND {play_key} = lk.len
"""

# The fact without its (open) songplay_id, for comparison.
SONGPLAY_FACT_SQL = FACT_SQL.format(key="duration", play_key="p.length")
SONGPLAY_DURATION_MATCH_SQL = FACT_SQL.format(key="floor(duration)", play_key="floor(p.length)")

SONGPLAY_KEY_COLLISIONS_SQL = """
WITH plays AS (SELECT DISTINCT * FROM listen_events WHERE page = 'NextSong')
SELECT md5(sessionId::VARCHAR || strftime(make_timestamp((ts // 1000) * 1000000), '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       count(*) AS plays
FROM plays GROUP BY 1 HAVING count(*) > 1
"""

UNMATCHED_PLAYS_SQL = """
SELECT artist, song, count(*) AS plays FROM listen_events p
WHERE page = 'NextSong' AND NOT EXISTS (SELECT 1 FROM song_files s WHERE s.title = p.song AND s.artist_name = p.artist)
GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------
# Clickstream analytics.


def plays_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per UTC hour of day over the whole log."""
    plays = plays_of(Tables(spark, data_dir).listen_events)
    return plays.groupBy(F.hour(epoch_ms_to_ts("ts")).alias("hour")).agg(F.count(F.lit(1)).alias("plays"))


PLAYS_BY_HOUR_SQL = """
SELECT hour(make_timestamp(ts * 1000))::INT AS hour, count(*) AS plays FROM listen_events WHERE page = 'NextSong' GROUP BY 1
"""


def artist_plays(events: DataFrame) -> DataFrame:
    """Plays per artist string."""
    return plays_of(events).groupBy("artist").agg(F.count(F.lit(1)).alias("plays"))


def top_artists(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most played artists, ties by artist."""
    return top_k(artist_plays(Tables(spark, data_dir).listen_events), [F.desc("plays"), F.asc_nulls_first("artist")], k)


TOP_ARTISTS_SQL = """
SELECT artist, count(*) AS plays FROM listen_events WHERE page = 'NextSong'
GROUP BY 1 ORDER BY plays DESC, artist ASC NULLS FIRST LIMIT 10
"""


def most_played_artists_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every artist whose play count equals the highest."""
    return top_with_ties(artist_plays(Tables(spark, data_dir).listen_events), "plays")


MOST_PLAYED_ARTISTS_TIES_SQL = """
WITH a AS (SELECT artist, count(*) AS plays FROM listen_events WHERE page = 'NextSong' GROUP BY 1)
SELECT artist, plays FROM a WHERE plays = (SELECT max(plays) FROM a)
"""


def pages_never_seen_logged_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that occur in the log but never on an anonymous (empty user id) row."""
    ev = Tables(spark, data_dir).listen_events
    # Each side is reduced to its few pages before they meet, so no task gets all rows of a frequent page.
    anonymous = ev.filter(~known_user()).select("page").distinct()
    return ev.select("page").distinct().subtract(anonymous)


PAGES_NEVER_SEEN_LOGGED_OUT_SQL = """
SELECT page FROM listen_events EXCEPT
SELECT page FROM listen_events WHERE coalesce(trim(userId, ' \t\n\r' || chr(11) || chr(12)) = '', true)
"""


def female_listener_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-empty user ids among rows with gender 'F'."""
    ev = Tables(spark, data_dir).listen_events
    f = ev.filter((F.col("gender") == "F") & known_user())
    return f.agg(F.count_distinct(trim_ws("userId")).alias("users"))


FEMALE_LISTENER_COUNT_SQL = """
SELECT count(DISTINCT trim(userId, ' \t\n\r' || chr(11) || chr(12))) AS users FROM listen_events
WHERE gender = 'F' AND trim(userId, ' \t\n\r' || chr(11) || chr(12)) <> ''
"""


def event_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, stddev, min and max of play length and session position, in one pass."""
    ev = Tables(spark, data_dir).listen_events
    stats = ev.agg(
        *[
            f(c).cast("double").alias(f"{name}_{c}")
            for c in ["length", "itemInSession"]
            for name, f in [("count", F.count), ("mean", F.mean), ("stddev", F.stddev_samp), ("min", F.min), ("max", F.max)]
        ]
    )
    rows = ", ".join(f"'{s}', {s}_length, {s}_itemInSession" for s in ["count", "mean", "stddev", "min", "max"])
    return stats.selectExpr(f"stack(5, {rows}) AS (summary, length, item_in_session)")


EVENT_PROFILE_SQL = """
SELECT 'count' AS summary, count(length)::DOUBLE AS length, count(itemInSession)::DOUBLE AS item_in_session FROM listen_events
UNION ALL SELECT 'mean', avg(length), avg(itemInSession) FROM listen_events
UNION ALL SELECT 'stddev', stddev_samp(length), stddev_samp(itemInSession) FROM listen_events
UNION ALL SELECT 'min', min(length), min(itemInSession)::DOUBLE FROM listen_events
UNION ALL SELECT 'max', max(length), max(itemInSession)::DOUBLE FROM listen_events
"""


def user_events(events: DataFrame) -> DataFrame:
    """Events of known users, with user_id = trimmed userId."""
    return events.filter(known_user()).withColumn("user_id", trim_ws("userId"))


def downgrade_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """phase = downgrade submissions of the user at or after each event (0: after the last)."""
    ev = user_events(Tables(spark, data_dir).listen_events).select("user_id", "ts", "page")
    marker = (F.col("page") == DOWNGRADE_PAGE).cast("long")
    return running_sum(ev, ["user_id"], "ts", marker, "phase", direction="from").select("user_id", "ts", "page", "phase")


DOWNGRADE_PHASES_SQL = """
WITH e AS (SELECT trim(userId, ' \t\n\r' || chr(11) || chr(12)) AS user_id, ts, page FROM listen_events
           WHERE trim(userId, ' \t\n\r' || chr(11) || chr(12)) <> '')
SELECT user_id, ts, page, (sum((page = 'Submit Downgrade')::BIGINT) OVER (PARTITION BY user_id ORDER BY ts DESC
       RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS phase
FROM e
"""


def avg_plays_between_home_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean number of plays per (user, period between home visits), empty periods dropped."""
    ev = user_events(Tables(spark, data_dir).listen_events).select("user_id", "ts", "page")
    marked = running_sum(ev, ["user_id"], "ts", (F.col("page") == HOME_PAGE).cast("long"), "period", direction="from")
    groups = marked.groupBy("user_id", "period").agg(F.count_if(F.col("page") == PLAY_PAGE).alias("plays"))
    kept = groups.filter(F.col("plays") > 0)
    return kept.agg(F.count(F.lit(1)).alias("periods"), F.avg("plays").alias("avg_plays"))


AVG_PLAYS_BETWEEN_HOME_VISITS_SQL = """
WITH e AS (SELECT trim(userId, ' \t\n\r' || chr(11) || chr(12)) AS user_id, ts, page FROM listen_events
           WHERE trim(userId, ' \t\n\r' || chr(11) || chr(12)) <> ''),
p AS (SELECT *, sum((page = 'Home')::BIGINT) OVER (PARTITION BY user_id ORDER BY ts DESC
       RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period FROM e),
g AS (SELECT user_id, period, count(*) FILTER (WHERE page = 'NextSong') AS plays FROM p GROUP BY 1, 2)
SELECT count(*) AS periods, avg(plays)::DOUBLE AS avg_plays FROM g WHERE plays > 0
"""


def running_plays_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each play, the user's plays so far (plays sharing a ts share the count)."""
    plays = user_events(plays_of(Tables(spark, data_dir).listen_events)).select("user_id", "ts", "song")
    return running_sum(plays, ["user_id"], "ts", F.lit(1), "plays_so_far", direction="up_to").select(
        "user_id", "ts", "song", "plays_so_far"
    )


RUNNING_PLAYS_PER_USER_SQL = """
WITH e AS (SELECT trim(userId, ' \t\n\r' || chr(11) || chr(12)) AS user_id, ts, song FROM listen_events
           WHERE page = 'NextSong' AND trim(userId, ' \t\n\r' || chr(11) || chr(12)) <> '')
SELECT user_id, ts, song, count(*) OVER (PARTITION BY user_id ORDER BY ts
       RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS plays_so_far
FROM e
"""


def daily_listeners_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct listeners per UTC day (HyperLogLog++, relative error `rsd`).

    The sketch is merged partially on every task, so a day or a user holding
    most rows costs no more than any other.
    """
    utc(spark)
    plays = plays_of(Tables(spark, data_dir).listen_events).filter(known_user())
    return plays.groupBy(F.to_date(epoch_ms_to_ts("ts")).alias("day")).agg(
        F.approx_count_distinct(trim_ws("userId"), rsd).cast("double").alias("listeners")
    )


# Exact counts, the answer the estimate approximates.
DAILY_LISTENERS_EXACT_SQL = """
SELECT make_timestamp(ts * 1000)::DATE AS day, count(DISTINCT trim(userId, ' \t\n\r' || chr(11) || chr(12)))::DOUBLE AS listeners
FROM listen_events WHERE page = 'NextSong' AND trim(userId, ' \t\n\r' || chr(11) || chr(12)) <> '' GROUP BY 1
"""


def monthly_active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listeners with a play per UTC calendar month, and how many of them played as paid users."""
    plays = user_events(plays_of(Tables(spark, data_dir).listen_events))
    month = F.date_trunc("month", epoch_ms_to_ts("ts")).cast("date")
    return plays.groupBy(month.alias("month")).agg(
        F.count_distinct("user_id").alias("listeners"),
        F.count_distinct(F.when(F.col("level") == "paid", F.col("user_id"))).alias("paid_listeners"),
    )


MONTHLY_ACTIVE_LISTENERS_SQL = """
WITH p AS (SELECT trim(userId, ' \t\n\r' || chr(11) || chr(12)) AS user_id, level, make_timestamp(ts * 1000) AS t
           FROM listen_events WHERE page = 'NextSong' AND trim(userId, ' \t\n\r' || chr(11) || chr(12)) <> '')
SELECT date_trunc('month', t)::DATE AS month, count(DISTINCT user_id) AS listeners,
       count(DISTINCT CASE WHEN level = 'paid' THEN user_id END) AS paid_listeners
FROM p GROUP BY 1
"""


def songplays_by_level_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and distinct sessions per (year, month, level) from the songplays fact."""
    utc(spark)
    fact = songplay_fact(spark, data_dir)
    return fact.groupBy(
        F.year("start_time").alias("year"), F.month("start_time").alias("month"), "level"
    ).agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("session_id").alias("sessions"))


SONGPLAYS_BY_LEVEL_MONTH_SQL = """
WITH plays AS (SELECT DISTINCT * FROM listen_events WHERE page = 'NextSong')
SELECT year(make_timestamp(ts * 1000))::INT AS year, month(make_timestamp(ts * 1000))::INT AS month, level,
       count(*) AS plays, count(DISTINCT sessionId) AS sessions
FROM plays GROUP BY 1, 2, 3
"""


def listener_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC month and level, the listeners who played at that level and how many of
    them play again (at any level) in the following month."""
    plays = user_events(plays_of(Tables(spark, data_dir).listen_events))
    month = F.date_trunc("month", epoch_ms_to_ts("ts")).cast("date")
    active = plays.select("user_id", month.alias("month"), "level").distinct()
    following = plays.select("user_id", F.add_months(month, -1).alias("month")).distinct().withColumn("_again", F.lit(True))
    joined = active.join(following, ["user_id", "month"], "left")
    return joined.groupBy("month", "level").agg(
        F.count(F.lit(1)).alias("listeners"),
        F.count_if(F.col("_again").isNotNull()).alias("retained"),
    ).withColumn("share_retained", F.col("retained") / F.col("listeners"))


LISTENER_RETENTION_SQL = """
WITH p AS (SELECT trim(userId, ' \t\n\r' || chr(11) || chr(12)) AS user_id, level,
                  date_trunc('month', make_timestamp(ts * 1000))::DATE AS month
           FROM listen_events WHERE page = 'NextSong' AND trim(userId, ' \t\n\r' || chr(11) || chr(12)) <> ''),
a AS (SELECT DISTINCT user_id, month, level FROM p),
n AS (SELECT DISTINCT user_id, (month - INTERVAL 1 MONTH)::DATE AS month FROM p)
SELECT a.month, a.level, count(*) AS listeners, count(n.user_id) AS retained,
       count(n.user_id)::DOUBLE / count(*) AS share_retained
FROM a LEFT JOIN n ON a.user_id = n.user_id AND a.month = n.month GROUP BY 1, 2
"""
