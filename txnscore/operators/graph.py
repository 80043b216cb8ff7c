"""Iterative graph algorithms over accounts, for paths of any length.

Each iteration is materialized in the workspace, so query plans stay short and losing an executor
costs at most part of one iteration. Edges are partitioned by size rather than by account, and
high-degree accounts are handled with partial aggregation and ``lookup_join``. No step collects all
of an account's edges in a single task.
"""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline_outer,
    min_by,
    posexplode,
    struct,
)

from txnscore.frames import union_all
from txnscore.functions.features import is_fraud, amount_or_null
from txnscore.kernels import shortcuts
from txnscore.operators.joins import lookup_join
from txnscore.workspace import (
    Stored,
    materialize_with_size,
    temporary_folder,
    materialize,
)

# A path contained in a single task is found in one iteration and confirmed in a second.
_PASSES_BEFORE_SHORTCUTTING = 2


def fraud_ring_members(history: DataFrame) -> DataFrame:
    """Return one row per fraud-linked account, with its ring's name, size and fraud totals."""
    frauds = history.filter(is_fraud()).dropna(subset=["name_orig", "name_dest"])
    components = connected_components(
        frauds.selectExpr("name_orig AS a", "name_dest AS b")
    )
    # Attribute each fraud to its sender and zero to its receiver to avoid double counting.
    endpoints = posexplode(array("name_dest", "name_orig")).alias("sent", "account")
    members = materialize_with_size(
        frauds.select(endpoints, amount_or_null().alias("amount"))
        .groupBy("account")
        .agg(
            expr("sum(sent) AS frauds"), expr("sum(if(sent = 1, amount, 0)) AS amount")
        )
        .join(components, "account", "left")
        .withColumn("component", coalesce("component", "account"))
    ).frame
    rings = members.groupBy("component").agg(
        F.min("account").alias("ring_name"),
        count("*").alias("ring_accounts"),
        F.sum("frauds").alias("ring_frauds"),
        F.sum("amount").alias("ring_amount"),
    )
    member_names = members.selectExpr("component", "account AS account_name")
    return lookup_join(member_names, materialize_with_size(rings), ["component"]).drop(
        "component"
    )


def trace_fraud_funds(history: DataFrame) -> DataFrame:
    """Find the earliest step at which known fraud funds could reach each account via transfers."""
    transactions = history.dropna(subset=["step", "name_dest"])
    direct_receivers = materialize_with_size(
        transactions.filter(is_fraud())
        .groupBy(col("name_dest").alias("account"))
        .agg(F.min("step").alias("first_step"), count("*").alias("direct_frauds"))
    )
    transfers = transactions.filter("txn_type = 'TRANSFER'").selectExpr(
        "name_orig AS account", "name_dest AS receiver", "step"
    )
    return (
        earliest_arrivals(direct_receivers.select("account", "first_step"), transfers)
        .join(direct_receivers.frame.drop("first_step"), "account", "left")
        .fillna(0, ["direct_frauds"])
        .withColumnRenamed("account", "account_name")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``account`` in the edges ``a``-``b`` to the representative of its ``component``.

    Accounts may be strings or numbers; those with only self-loops are omitted. Uses randomised
    contraction (Boegeholz et al., ICDE 2020): each account merges into its neighbour with the
    lowest random rank, which shrinks even a long path by a constant factor per iteration.
    """
    with temporary_folder(edges.sparkSession, "links") as scratch_dir:
        remaining_edges = materialize_with_size(_deduplicate_edges(edges), scratch_dir)
        mappings: list[Stored] = []
        while remaining_edges.row_count or not mappings:
            mapping = materialize_with_size(
                _merge_targets(remaining_edges, pass_no=len(mappings)), scratch_dir
            )
            remaining_edges = materialize_with_size(
                _deduplicate_edges(
                    _relabel_with_components(remaining_edges, mapping, "a", "b")
                ),
                scratch_dir,
            )
            mappings.append(mapping)
        components = mappings.pop()
        for previous_mapping in reversed(mappings):
            components = materialize_with_size(
                _relabel_with_components(previous_mapping, components, "component"),
                scratch_dir,
            )
        return materialize(components.frame)


def earliest_arrivals(seed_accounts: Stored, transfers: DataFrame) -> DataFrame:
    """Compute the ``first_step`` at which each ``account`` is reachable.

    ``seed_accounts`` (``account``, ``first_step``) must be unique by account. A transfer
    (``account``, ``receiver``, ``step``) reaches its receiver if its sender was reached at or
    before its step.

    Transfers are stored as *routes*: funds in ``account`` by ``leave_by`` reach ``receiver`` at
    ``step``. Each iteration expands the frontier, the accounts whose first step just improved.
    Paths that span tasks would need one iteration per hop, so routes are pruned and shortcut
    between iterations. Traversed and unreachable routes are dropped, and routes out of an account
    with only one or two distinct senders are rewritten to start at those senders. This doubles the
    number of hops they cover each time (pointer jumping).
    """
    frontier = seed_accounts
    arrivals = [seed_accounts.frame]
    with temporary_folder(transfers.sparkSession, "routes") as scratch_dir:
        routes = materialize_with_size(
            _sort_routes_by_time(transfers.withColumn("leave_by", col("step"))),
            scratch_dir,
        )
        while frontier.row_count:
            if len(arrivals) > _PASSES_BEFORE_SHORTCUTTING:
                incoming_summary = materialize_with_size(
                    _summarise_incoming_routes(
                        routes.frame, union_all(arrivals[:-1]), frontier.frame
                    ),
                    scratch_dir,
                )
                routes = materialize_with_size(
                    _sort_routes_by_time(_shortcut_routes(routes, incoming_summary)),
                    scratch_dir,
                )
                arrivals = [
                    incoming_summary.frame.select("account", "first_step").dropna(),
                    frontier.frame,
                ]
            frontier = materialize_with_size(
                _improved_arrivals(routes, frontier, union_all(arrivals)), scratch_dir
            )
            arrivals.append(frontier.frame)
        earliest_step = F.min("first_step").alias("first_step")
        return materialize(union_all(arrivals).groupBy("account").agg(earliest_step))


def _improved_arrivals(
    routes: Stored, frontier: Stored, known_arrivals: DataFrame
) -> DataFrame:
    """Expand the frontier and return arrivals that are new or earlier than ``known_arrivals``."""
    return (
        lookup_join(routes.frame, frontier, ["account"], keys_as_in=routes)
        .coalesce(_chunk_count(routes))
        .mapInArrow(shortcuts.onward_arrivals, "account string, offer int")
        .unionByName(known_arrivals, allowMissingColumns=True)
        .groupBy("account")
        .agg(F.min("offer").alias("offer"), F.min("first_step").alias("first_step"))
        .filter("first_step IS NULL OR offer < first_step")
        .selectExpr("account", "offer AS first_step")
    )


def _summarise_incoming_routes(
    routes: DataFrame, visited: DataFrame, frontier: DataFrame
) -> DataFrame:
    """Return each account's earliest expanded (``first_step``) and pending (``soonest``) arrival.

    If all pending arrivals are routes from one or two senders, ``sources`` lists those senders,
    each with a ``timetable`` of at most one entry per step.
    """
    incoming = routes.groupBy(col("receiver"), col("account").alias("source")).agg(
        F.min("step").alias("step"),
        collect_list(struct("step", "leave_by")).alias("timetable"),
    )
    pending = frontier.selectExpr("account", "first_step AS step")
    can_shortcut = "count(sender) = count(step) AND count(sender) <= 2"
    return (
        incoming.selectExpr(
            "receiver AS account", "step", "struct(source, timetable) AS sender"
        )
        .unionByName(pending, allowMissingColumns=True)
        .unionByName(visited, allowMissingColumns=True)
        .groupBy("account")
        .agg(
            F.min("first_step").alias("first_step"),
            F.min("step").alias("soonest"),
            expr(
                f"if({can_shortcut}, array_distinct(array(min(sender), max(sender))), NULL) AS sources"
            ),
        )
    )


def _shortcut_routes(routes: Stored, incoming_summary: Stored) -> DataFrame:
    """Prune unusable routes and rewrite the rest to start at their ``sources``, where listed.

    A rewritten route uses the source's latest departure that arrives by the original ``leave_by``.
    """
    latest_departure = (
        "array_max(filter(timetable, way -> way.step <= leave_by).leave_by)"
    )
    return (
        lookup_join(
            routes.frame, incoming_summary, ["account"], "inner", keys_as_in=routes
        )
        .filter("soonest <= leave_by AND (first_step IS NULL OR first_step > leave_by)")
        .select(*routes.frame.columns, inline_outer("sources"))
        .selectExpr(
            "coalesce(source, account) AS account",
            f"if(source IS NULL, leave_by, {latest_departure}) AS leave_by",
            "receiver",
            "step",
        )
        .filter("leave_by IS NOT NULL")
    )


def _sort_routes_by_time(routes: DataFrame) -> DataFrame:
    """Drop self-loops, deduplicate the routes and range-partition them by time.

    Paths run forward in time, so this lets one task traverse many hops. Among routes that differ
    only in ``leave_by``, the latest is kept because it dominates the others.
    """
    route_keys = "step", "account", "receiver"
    deduplicated = (
        routes.filter("account != receiver")
        .groupBy(*route_keys)
        .agg(expr("max(leave_by) leave_by"))
    )
    return deduplicated.repartitionByRange(*route_keys)


def _chunk_count(edges: Stored) -> int:
    """Return the number of chunk-sized partitions; smaller ones would split paths across tasks."""
    return max(1, ceil(edges.byte_count / shortcuts.CHUNK_BYTES))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _merge_targets(edges: Stored, pass_no: int) -> DataFrame:
    """Map each account to the lowest-ranked account known to be connected to it, itself included.

    Ranks are rehashed on every iteration.
    """
    ranks = (f"xxhash64({pass_no}, {endpoint}) AS {endpoint}_rank" for endpoint in "ab")
    account_type = dict(edges.frame.dtypes)["a"]
    output_schema = f"account {account_type}, contact {account_type}, rank bigint"
    return (
        edges.frame.coalesce(_chunk_count(edges))
        .selectExpr("a", "b", *ranks)
        .mapInArrow(shortcuts.lowest_ranked_contacts, output_schema)
        .groupBy("account")
        .agg(min_by("contact", "rank").alias("component"))
    )


def _relabel_with_components(
    table: Stored, mapping: Stored, *columns: str
) -> DataFrame:
    """Replace the accounts in ``columns`` with their components, keeping unmapped accounts."""
    relabelled = table.frame
    for column in columns:
        lookup = mapping.select(f"account AS {column}", "component AS target")
        joined = lookup_join(relabelled, lookup, [column], keys_as_in=table)
        relabelled = joined.withColumn(column, coalesce("target", column)).drop(
            "target"
        )
    return relabelled
