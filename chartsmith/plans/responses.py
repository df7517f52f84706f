"""From landed top-tracks responses to typed track entries and the daily snapshot.

The stages, each a plain DataFrame function:

1. ``parse_track_responses`` - decode each body once against the track schema and
   classify it (``ok``, ``bad_value``, ``no_array``, ``malformed``); add the process
   date (UTC date of ``fetched_at``).
2. ``choose_responses`` - per (artist_id, country_code, process_date) keep the usable
   response with the latest ``fetched_at`` then the larger ``response_id``.  Identical
   landed copies tie and collapse.  The market travels with the response, so a short
   or long track list can never shift another response's market.
3. ``track_entries`` - one typed row per array element with its position.
4. ``classify_entries`` - the first reason an entry cannot be loaded
   (``null``, ``type``, ``length``, ``duplicate``) or NULL when it is loadable.
5. ``snapshot_rows`` - the loadable entries in the warehouse layout.

Parsing happens before any shuffle, so exchanges carry the few typed fields the
jobs read instead of the raw JSON text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartsmith.contract import TRACK_ENTRY, TRACK_LENGTH_LIMITS
from chartsmith.functions.keys import composite_key
from chartsmith.functions.text import first_element
from chartsmith.functions.time import utc_date, utc_wall_clock
from chartsmith.operators.dedupe import latest_per_key
from chartsmith.operators.nested import flatten_records, project_paths, with_elements

USABLE = ("ok", "bad_value")
REQUEST_COLS = ["response_id", "artist_id", "country_code", "fetched_at"]


def parse_track_responses(responses: DataFrame) -> DataFrame:
    """Decode bodies of status-200 responses; add ``outcome``, ``tracks``, ``process_date``
    and ``mistyped`` (per element: popularity present in the JSON but not an INT).

    Non-200 responses get outcome ``status`` and are not parsed.  ``mistyped`` only
    re-reads the raw text of ``bad_value`` bodies, and only when a job asks for it.
    """
    answered = responses.withColumn("_body", F.when(F.col("status") == 200, F.col("body")))
    df = with_elements(answered, "_body", "tracks", TRACK_ENTRY, "tracks", "outcome")
    accepted = F.coalesce(F.col("status") == 200, F.lit(False))
    df = (df.withColumn("outcome", F.when(accepted, F.col("outcome")).otherwise("status"))
          .withColumn("process_date", utc_date(F.col("fetched_at"))))
    mistyped = F.when(F.col("outcome") == "bad_value", F.transform(
        F.col("tracks"),
        lambda t, i: t.getField("popularity").isNull() & F.call_function(
            "get_json_object", F.col("body"),
            F.concat(F.lit("$.tracks["), i.cast("string"), F.lit("].popularity"))).isNotNull()))
    return df.withColumn("mistyped", mistyped).drop("_body")


def usable(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("outcome").isin(*USABLE))


def choose_responses(parsed: DataFrame) -> DataFrame:
    """The latest usable response per (artist_id, country_code, process_date)."""
    return latest_per_key(usable(parsed), ["artist_id", "country_code", "process_date"],
                          [F.col("fetched_at").desc(), F.col("response_id").desc()])


def rank_responses(parsed: DataFrame, dealt_by: Sequence[str] = ()) -> DataFrame:
    """Mark every response ``chosen``, ``superseded`` or ``rejected`` in one window pass.

    Within each (artist_id, country_code, process_date) group usable responses sort
    first, latest ``fetched_at`` then larger ``response_id`` first; the first one is
    chosen if usable.  Unusable responses are rejected, each landed copy but one
    marked ``copy`` so a rejection is reported once.  Copies share the group key, so
    the second window reuses the first one's partitioning without a shuffle.

    ``dealt_by`` names columns that are equal within a group; rows dealt to tasks by them
    and the process date are not shuffled.
    """
    group = ["artist_id", "country_code", "process_date", *dealt_by]
    is_usable = F.col("outcome").isin(*USABLE)
    order = Window.partitionBy(*group).orderBy(is_usable.desc(), F.col("fetched_at").desc(),
                                               F.col("response_id").desc())
    copies = Window.partitionBy(*group, "response_id").orderBy(F.col("fetched_at"))
    ranked = (parsed.withColumn("_rank", F.row_number().over(order))
              .withColumn("_copy", F.row_number().over(copies)))
    role = (F.when(is_usable & (F.col("_rank") == 1), "chosen")
            .when(is_usable, "superseded")
            .when(F.col("_copy") == 1, "rejected")
            .otherwise("copy"))
    return ranked.withColumn("role", role).drop("_rank", "_copy")


def track_entries(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per track element: request columns, ``track_pos``, the seven fields,
    ``artist_ids`` (every credited artist id in credit order) and ``mistyped``
    (popularity present but not an INT)."""
    keep = list(keep or [c for c in REQUEST_COLS + ["process_date"] if c in responses.columns])
    t = F.col("_t")
    flat = flatten_records(responses.select(*keep, "mistyped", "tracks"), "tracks", "_pos", "_t")
    mistyped = F.coalesce(F.get(F.col("mistyped"), F.col("_pos")), F.lit(False))
    return project_paths(flat, {
        "track_pos": F.col("_pos").cast("int"),
        "id_song": t.getField("id"),
        "song_name": t.getField("name"),
        "artist": first_element(t.getField("artists"), "name"),
        "album": t.getField("album").getField("name"),
        "release_date": t.getField("album").getField("release_date"),
        "popularity": t.getField("popularity"),
        "duration_ms": t.getField("duration_ms"),
        "song_link": t.getField("external_urls").getField("web"),
        "artist_ids": F.transform(t.getField("artists"), lambda a: a.getField("id")),
        "mistyped": mistyped,
    }, keep)


def invalid_reason() -> Column:
    """First reason an entry is not loadable: ``null``, ``type`` or ``length`` (else NULL).

    ``null``: one of the seven fields is NULL or missing; ``type``: popularity is
    present but quoted or beyond INT range; ``length``: a text exceeds its limit.
    """
    other_null = F.lit(False)
    for name in ["id_song", "song_name", "artist", "album", "duration_ms", "song_link"]:
        other_null = other_null | F.col(name).isNull()
    too_long = F.lit(False)
    for name, limit in TRACK_LENGTH_LIMITS.items():
        too_long = too_long | (F.length(name) > limit)
    pop_null = F.col("popularity").isNull()
    return (F.when(other_null | (pop_null & ~F.col("mistyped")), "null")
            .when(pop_null, "type")
            .when(too_long, "length"))


def classify_entries(entries: DataFrame, rejected: Column | None = None,
                     rejection: Column | None = None, dealt_by: Sequence[str] = ()) -> DataFrame:
    """Add ``alternate_key``, ``reason`` and ``key_rows`` (valid entries of that key and date).

    Valid entries whose key repeats within a process date get ``duplicate``, all of them,
    since the load cannot pick one.

    Rows flagged by ``rejected`` take the ``rejection`` reason instead.  Rows without
    a key are windowed under a key of their own, so NULL keys never gather in one task.
    ``dealt_by`` names columns that are equal wherever the key is, as in ``rank_responses``.
    """
    reason = invalid_reason()
    if rejected is not None:
        reason = F.when(rejected, rejection).otherwise(reason)
    df = (entries.withColumn("alternate_key", composite_key(F.col("id_song"), F.col("country_code")))
          .withColumn("reason", reason))
    own_key = F.concat_ws("/", F.lit("\u0000"), F.col("response_id").cast("string"),
                          F.col("track_pos").cast("string"))
    per_key = Window.partitionBy("process_date", *dealt_by, F.coalesce(F.col("alternate_key"), own_key))
    df = df.withColumn("key_rows", F.count_if(F.col("reason").isNull()).over(per_key))
    return df.withColumn("reason", F.when(F.col("reason").isNull() & (F.col("key_rows") > 1), "duplicate")
                         .otherwise(F.col("reason")))


def snapshot_rows(classified: DataFrame) -> DataFrame:
    """Loadable entries in the snapshot layout; ``timestamp_`` is the fetch time in UTC."""
    return classified.where(F.col("reason").isNull()).select(
        "process_date", "alternate_key", "id_song", "song_name", "artist", "album",
        "popularity", "duration_ms", "song_link", "country_code",
        utc_wall_clock(F.col("fetched_at")).alias("timestamp_"))


def build_snapshot(responses: DataFrame) -> DataFrame:
    """Landed responses -> loadable snapshot rows for every process date present."""
    chosen = choose_responses(parse_track_responses(responses))
    return snapshot_rows(classify_entries(track_entries(chosen)))


def response_entries(responses: DataFrame, distinct: bool = True) -> DataFrame:
    """Track entries of every usable response (not only the chosen ones).

    With ``distinct`` identical landed copies of a response count once.
    """
    parsed = usable(parse_track_responses(responses))
    if distinct:
        parsed = parsed.dropDuplicates(["response_id"])
    return track_entries(parsed)
