"""Apply add and remove requests to many watchlists at once.

Watchlists are tables of entries (``list_id``, ``position``, ``ticker``). Requests are applied in
order of ``requested_at`` and then ``request_id``. A request's outcome depends only on counts of
earlier requests for the same watchlist and ticker, so no watchlist has to be replayed sequentially
in a single task.

An update has two steps: one of the ``*_outcomes`` functions assigns each request a ``status``, and
:func:`build_updated_watchlists` builds the new watchlists from those outcomes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    flatten,
    greatest,
    least,
    lit,
    posexplode_outer,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
)

from quotemill.functions.aggregates import collect_ordered_list
from quotemill.operators.joins import lookup_join
from quotemill.operators.ordering import (
    with_group_row_number,
    with_running_sums_and_lags,
)

REQUEST_VERBS = ("add", "remove")
STATUSES = ("added", "already_present", "removed", "not_found")
MEMBERSHIP_KEYS = ["list_id", "ticker"]
_REQUEST_SORT_KEYS = ["requested_at", "request_id"]


def is_actionable(verbs: Sequence[str] = REQUEST_VERBS) -> Column:
    """Check that a request has a ticker and its verb exactly matches one of ``verbs``; never null."""
    return coalesce(col("verb").isin(*verbs), lit(False)) & col("ticker").isNotNull()


def get_actionable_requests(
    raw_requests: DataFrame,
    verbs: Sequence[str] = REQUEST_VERBS,
    uppercase: bool = True,
) -> DataFrame:
    """Filter to actionable requests, optionally uppercase their tickers, and deduplicate."""
    ticker = upper("ticker") if uppercase else col("ticker")
    actionable = raw_requests.filter(is_actionable(verbs))
    return actionable.select(
        "list_id", ticker.alias("ticker"), *_REQUEST_SORT_KEYS, "verb"
    ).distinct()


def add_outcomes(entries: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute outcomes of add requests, each of which appends its ticker unless already present.

    ``position`` is the position of the ticker's first occurrence in the resulting watchlist.
    """
    request_key = struct(*_REQUEST_SORT_KEYS)
    saved_position = col("saved_position")
    memberships = (
        entries.unionByName(
            requests.select(*MEMBERSHIP_KEYS, request_key.alias("request")), True
        )
        .groupBy(*MEMBERSHIP_KEYS)
        .agg(
            F.min("position").alias("saved_position"),
            greatest(count("position"), lit(1)).alias("places"),
            when(F.min("position").isNull(), F.min("request")).alias("adding_request"),
        )
    )
    # Saved tickers have a null adding_request and sort first, so new tickers are appended.
    sort_keys = ["adding_request", "saved_position"]
    positions = with_running_sums_and_lags(
        memberships, ["list_id"], sort_keys, sums={"filled": col("places")}
    )
    positions = positions.withColumn(
        "position", coalesce(saved_position, col("filled").cast("int"))
    )
    status = when(request_key == col("adding_request"), "added").otherwise(
        "already_present"
    )
    requests_with_positions = lookup_join(requests, positions, MEMBERSHIP_KEYS)
    return requests_with_positions.select(
        *_REQUEST_SORT_KEYS, *MEMBERSHIP_KEYS, status.alias("status"), "position"
    )


def remove_outcomes(entries: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute outcomes of remove requests, each deleting its ticker's first remaining occurrence.

    ``position`` is that occurrence's original position in the saved watchlist.
    """
    # Window partitions are bounded: a ticker's duplicates in a saved list come from one document.
    occurrence_window = Window.partitionBy(*MEMBERSHIP_KEYS).orderBy("position")
    numbered_entries = entries.withColumn(
        "occurrence", row_number().over(occurrence_window)
    )
    status = when(col("position").isNull(), "not_found").otherwise("removed")
    return (
        with_group_row_number(
            requests, MEMBERSHIP_KEYS, _REQUEST_SORT_KEYS, "occurrence"
        )
        .join(numbered_entries, [*MEMBERSHIP_KEYS, "occurrence"], "left")
        .select(
            *_REQUEST_SORT_KEYS, *MEMBERSHIP_KEYS, status.alias("status"), "position"
        )
    )


def _replay_requests(entries: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request with its ``status``, plus an initial 'saved' event per saved ticker.

    A ticker is present while its removal count is below its number of saved occurrences.
    After that, it is present if and only if the latest request was an add.
    """
    saved_counts = entries.groupBy(*MEMBERSHIP_KEYS).agg(
        count("*").alias("occurrences")
    )
    is_add = col("verb") == "add"
    is_remove = col("verb") == "remove"
    events = with_running_sums_and_lags(
        saved_counts.withColumn("verb", lit("saved")).unionByName(
            requests, allowMissingColumns=True
        ),
        MEMBERSHIP_KEYS,
        _REQUEST_SORT_KEYS,
        sums={
            "saved": coalesce("occurrences", lit(0)),
            "removals": is_remove.cast("int"),
        },
        previous={"previous_verb": col("verb")},
    )
    remaining_count = col("saved") - col("removals")
    was_present = (remaining_count + is_remove.cast("int") > 0) | (
        col("previous_verb") == "add"
    )
    status = (
        when(is_add, when(was_present, "already_present").otherwise("added"))
        .when(is_remove, when(was_present, "removed").otherwise("not_found"))
        .otherwise("saved")
    )
    is_present = is_add | (remaining_count > 0)
    return events.select(
        *MEMBERSHIP_KEYS,
        *_REQUEST_SORT_KEYS,
        "verb",
        status.alias("status"),
        is_present.alias("held"),
    )


def request_outcomes(entries: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute outcomes of a mixed batch of add and remove requests."""
    return (
        _replay_requests(entries, requests).filter(col("verb") != "saved").drop("held")
    )


def build_updated_watchlists(
    entries: DataFrame, outcomes: DataFrame, list_ids: DataFrame
) -> DataFrame:
    """Return the ordered ``tickers`` and status counts for every watchlist found in any input.

    A ticker that is removed and re-added moves to the end.
    """
    status = col("status")
    change_event = when(
        status.isin("added", "removed"), struct(*_REQUEST_SORT_KEYS, "status")
    )
    memberships = (
        entries.unionByName(
            outcomes.select(*MEMBERSHIP_KEYS, *_REQUEST_SORT_KEYS, "status"),
            allowMissingColumns=True,
        )
        .unionByName(list_ids.select("list_id"), allowMissingColumns=True)
        .groupBy(*MEMBERSHIP_KEYS)
        .agg(
            sort_array(collect_list("position")).alias("saved"),
            F.max(change_event).alias("last"),
            *(count_if(status == name).alias(name) for name in STATUSES),
        )
    )
    # An add succeeds only after all saved occurrences are removed, so a ticker is never both
    # retained and added in the same watchlist.
    removed_count = least("removed", size("saved")).cast("int")
    retained_positions = F.slice("saved", removed_count + 1, size("saved"))
    retained_entries = when(
        size(retained_positions) > 0,
        transform(retained_positions, lambda pos: struct(pos, "ticker")),
    )
    added_tickers = collect_ordered_list(
        when(col("last.status") == "added", col("ticker")), "last"
    )
    tickers = concat(
        sort_array(flatten(collect_list(retained_entries)))["ticker"], added_tickers
    )
    status_counts = [F.sum(name).alias(name) for name in STATUSES]
    return memberships.groupBy("list_id").agg(tickers.alias("tickers"), *status_counts)


def apply_ticker_renames(watchlists: DataFrame, renames: DataFrame) -> DataFrame:
    """Map tickers to their ``current`` symbol in ``renames`` and deduplicate, keeping the first.

    Returns each watchlist's ``tickers`` with counts of ``renamed`` and ``dropped`` entries.
    """
    entries = watchlists.select(
        "list_id", posexplode_outer("tickers").alias("position", "ticker")
    )
    ordered_tickers = collect_ordered_list(coalesce("current", "ticker"), "position")
    tickers = array_distinct(ordered_tickers)
    return (
        lookup_join(entries, renames, ["ticker"], "left")
        .groupBy("list_id")
        .agg(
            tickers.alias("tickers"),
            count_if(col("current") != col("ticker")).alias("renamed"),
            (count("ticker") - size(tickers)).alias("dropped"),
        )
    )


def compute_membership_intervals(entries: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute the time intervals during which each ticker was on each watchlist.

    ``added_at`` is null if the interval began with the saved watchlist, and ``removed_at`` is null
    if the interval is still open.
    """
    is_interval_start = col("status").isin("saved", "added")
    is_interval_end = (col("status") == "removed") & ~col("held")
    changes = _replay_requests(entries, requests).filter(
        is_interval_start | is_interval_end
    )
    return (
        with_running_sums_and_lags(
            changes,
            MEMBERSHIP_KEYS,
            _REQUEST_SORT_KEYS,
            sums={"spell_no": is_interval_start.cast("int")},
        )
        .groupBy(*MEMBERSHIP_KEYS, col("spell_no").cast("int").alias("spell_no"))
        .agg(
            F.max(when(is_interval_start, col("requested_at"))).alias("added_at"),
            F.max(when(is_interval_end, col("requested_at"))).alias("removed_at"),
        )
    )


def membership(requests: DataFrame) -> DataFrame:
    """Count requests per watchlist and ticker, and flag whether the latest one was an add."""
    return merge_membership(
        requests.select(
            *MEMBERSHIP_KEYS,
            (col("verb") == "add").alias("watched"),
            col("request_id").alias("last_request_id"),
            col("requested_at").alias("last_requested_at"),
            lit(1).alias("request_count"),
        )
    )


def merge_membership(states: DataFrame) -> DataFrame:
    """Merge :func:`membership` rows computed from disjoint sets of requests."""
    latest_state = F.max(struct("last_requested_at", "last_request_id", "watched"))
    return states.groupBy(*MEMBERSHIP_KEYS).agg(
        *(
            latest_state[name].alias(name)
            for name in ("watched", "last_request_id", "last_requested_at")
        ),
        F.sum("request_count").alias("request_count"),
    )
