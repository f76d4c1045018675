"""Detection of actor pairs that repeatedly co-occur at the same place and time.

A plain self-join is quadratic at a popular place, and nearly all of the resulting pairs co-occur only once. Events in
dense time windows are therefore *deferred* instead of joined to each other. Three strategies together find every
match that affects the result:

* Matches in which at least one event is not deferred are found by a direct join.
* Actors whose deferred events match at two or more places share a *signature*: two places and their timestamps.
  Signatures rarely match by chance.
* Any other pair has deferred matches at no more than one place, which matters only if its direct matches are at most
  one place short of the minimum. Those few pairs are checked by lookup.

A very active actor may have more signatures than matches. It generates no signatures and defers only its
``min_places - 1`` densest places, so any qualifying partner has at least one direct match and is also looked up.

The thresholds below only select the strategy. They never change the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
)

from storepulse.functions.time import floor_div
from storepulse.operators.joins import SaltedFacts, interval_join, lookup_join
from storepulse.operators.ranking import top_n
from storepulse.operators.sequences import with_bounded_window
from storepulse.storage.scratch import ScratchTable, save

CROWD = 32
MAX_SIGNATURES_PER_ACTOR = 1_000_000
EVENT_COLUMNS = ["actor", "place", "epoch_s"]


def find_cooccurring_pairs(
    moments: DataFrame, within_s: int, min_places: int
) -> DataFrame:
    """Find actors ``a`` < ``b`` with events at most ``within_s`` apart at ``min_places`` or more distinct ``places``.

    ``moments`` holds the events, with columns ``actor``, ``place`` and ``epoch_s``.
    """
    if min_places < 2:
        raise ValueError("a single meeting says nothing: min_places must be at least 2")
    events = save(moments.select(EVENT_COLUMNS).distinct(), "moments")
    place_counts = events.rows.groupBy("actor").agg(
        count_distinct("place").alias("places")
    )
    eligible_actors = place_counts.filter(col("places") >= min_places).select("actor")
    moments = save(
        lookup_join(events.rows, eligible_actors, ["actor"], "semi", events.is_small),
        "eligible",
    ).rows
    deferred = _defer_dense_events(moments, within_s, min_places - 1)
    if deferred.count:
        direct_events = lookup_join(
            moments, deferred.rows, EVENT_COLUMNS, "anti", deferred.is_small
        )
        direct_matches = save(
            _meetings(direct_events, moments, within_s).distinct(), "meetings"
        ).rows
        lookup_matches = _lookup_deferred_matches(
            _count_places(direct_matches), deferred, within_s, min_places
        )
        matches = direct_matches.union(
            _match_by_signature(deferred.rows.filter("signs"), within_s)
        ).union(lookup_matches)
    else:
        matches = _meetings(moments, moments, within_s)
    return _count_places(matches).filter(col("places") >= min_places)


def _count_places(matches: DataFrame) -> DataFrame:
    return matches.groupBy("a", "b").agg(count_distinct("place").alias("places"))


def _defer_dense_events(
    moments: DataFrame, within_s: int, max_fallback_places: int
) -> ScratchTable:
    """Select events in dense windows to defer, with ``signs`` indicating whether the actor generates signatures.

    Actors without signatures defer only the events at their ``max_fallback_places`` densest places.
    """
    dense_windows = with_bounded_window(
        moments.groupBy("place", "epoch_s").count(),
        ["place"],
        lambda window: {
            "crowd": F.sum("count").over(
                window.orderBy("epoch_s").rangeBetween(-within_s, within_s)
            )
        },
        before_s=within_s,
        after_s=within_s,
    )
    dense_windows = save(
        dense_windows.filter(col("crowd") > CROWD).drop("count"), "crowds"
    )
    dense_events = save(
        lookup_join(
            moments,
            dense_windows.rows,
            ["place", "epoch_s"],
            is_small=dense_windows.is_small,
        ),
        "crowded",
    )
    if not dense_events.count:
        return dense_events
    signature_count = (F.pow(F.sum("moments"), 2) - F.sum(F.pow("moments", 2))) / 2
    actor_places = dense_events.rows.groupBy("actor", "place").agg(
        count("*").alias("moments"), F.sum("crowd").alias("meetings")
    )
    uses_signatures = signature_count <= least(
        F.sum("meetings"), lit(MAX_SIGNATURES_PER_ACTOR)
    )
    actor_places = lookup_join(
        actor_places,
        actor_places.groupBy("actor").agg(uses_signatures.alias("signs")),
        ["actor"],
        is_small=dense_events.is_small,
    )
    densest_places = top_n(
        actor_places.filter("NOT signs"),
        ["actor"],
        [desc("meetings"), "place"],
        max_fallback_places,
    )
    deferred_places = (
        actor_places.filter("signs")
        .union(densest_places.drop("rank"))
        .select("actor", "place", "signs")
    )
    return save(
        lookup_join(
            dense_events.rows.select(EVENT_COLUMNS),
            deferred_places,
            ["actor", "place"],
            is_small=dense_events.is_small,
        ),
        "deferred",
    )


def _meetings(moments: DataFrame, others: DataFrame, within_s: int) -> DataFrame:
    others = others.select(
        col("actor").alias("other"), "place", col("epoch_s").alias("other_s")
    )
    return (
        interval_join(
            moments,
            others,
            ["place"],
            ("epoch_s", "other_s"),
            -within_s,
            within_s,
            split_crowds=True,
        )
        .filter("actor != other")
        .select(
            least("actor", "other").alias("a"),
            greatest("actor", "other").alias("b"),
            "place",
        )
    )


def _match_by_signature(deferred: DataFrame, within_s: int) -> DataFrame:
    second_events = deferred.select(
        "actor", col("place").alias("place2"), col("epoch_s").alias("epoch2_s")
    )
    # Join the distinct second places first to avoid pairing an actor's events at the same place.
    signatures = (
        deferred.join(second_events.select("actor", "place2").distinct(), "actor")
        .filter("place < place2")
        .join(second_events, ["actor", "place2"])
        .select("actor", "place", "place2", "epoch_s", "epoch2_s")
    )
    # The interval join buckets the first timestamp. Bucket the second one the same way here.
    bucket_s = 4 * within_s + 2
    nearby_buckets = sequence(
        *(floor_div(col("b2_s") + offset, bucket_s) for offset in (-within_s, within_s))
    )
    left = signatures.toDF("a", "place", "place2", "a_s", "a2_s").withColumn(
        "slot2", floor_div("a2_s", bucket_s)
    )
    right = signatures.toDF("b", "place", "place2", "b_s", "b2_s").withColumn(
        "slot2", explode(nearby_buckets)
    )
    return (
        interval_join(
            left,
            right,
            ["place", "place2", "slot2"],
            ("a_s", "b_s"),
            -within_s,
            within_s,
        )
        .filter((col("a") < col("b")) & (F.abs(col("a2_s") - col("b2_s")) <= within_s))
        .select("a", "b", explode(array("place", "place2")))
    )


def _lookup_deferred_matches(
    pairs: DataFrame, deferred: ScratchTable, within_s: int, min_places: int
) -> DataFrame:
    """Find deferred matches for the ``pairs`` that could reach ``min_places`` without a shared signature.

    The actor with fewer deferred events is used as the probe side of the lookup.
    """
    counts = deferred.rows.groupBy("actor", "signs").count()
    for actor in "ab":
        actor_counts = counts.toDF(actor, f"{actor}_signs", f"{actor}_moments")
        pairs = lookup_join(pairs, actor_counts, [actor], is_small=deferred.is_small)
    pairs = pairs.filter(
        (col("places") >= min_places - 1) | expr("NOT (a_signs AND b_signs)")
    )
    roles = {
        "seeker": expr("if(a_moments <= b_moments, a, b)"),
        "sought": expr("if(a_moments <= b_moments, b, a)"),
    }
    probe_events, target_events = (
        deferred.rows.select(EVENT_COLUMNS).toDF(role, "place", f"{role}_s")
        for role in roles
    )
    salted_pairs = SaltedFacts(
        save(pairs.withColumns(roles).select("a", "b", *roles), "searches").rows,
        ["seeker"],
    )
    probes = salted_pairs.salted.join(
        salted_pairs.spread(probe_events), ["seeker", "_salt"]
    )
    time_cols = ("seeker_s", "sought_s")
    matches = interval_join(
        probes,
        target_events,
        ["sought", "place"],
        time_cols,
        -within_s,
        within_s,
        "semi",
    )
    return matches.select("a", "b", "place")
