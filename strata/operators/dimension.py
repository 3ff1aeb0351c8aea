"""Type-2 customer dimension: building, folding a batch in, and inspecting it.

Dimension rows (one per version):
``id, customer_surrogate_id, <attributes>, datetime_updated, current,
valid_from, valid_to``.  A version is open from its update time until the
next version's; the last is current and open until 2099-01-01 12:00 UTC.
A closed version's ``datetime_updated`` is its closing time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.keys import open_end, surrogate_key
from strata.operators.sequence import with_successor
from strata.operators.versions import timeline, usable_rows, versions
from strata.sources.feeds import CUSTOMER_ATTRIBUTES

DIMENSION_COLUMNS = ["id", "customer_surrogate_id", "first_name", "last_name", "state_id",
                     "datetime_created", "datetime_updated", "current", "valid_from", "valid_to"]
CHANGE_COLUMNS = ["batch_label"] + DIMENSION_COLUMNS


def chain_versions(vers: DataFrame, keep: list[str] | None = None, one_task: bool = False) -> DataFrame:
    """Turn one-row-per-version input (id, datetime_updated, attributes) into dimension rows.

    With ``one_task`` one window chains the versions, which suits rows that are few.
    """
    if one_task:
        chained = vers.withColumn("_next_t", F.lead("datetime_updated").over(
            Window.partitionBy("id").orderBy("datetime_updated")))
    else:
        chained = with_successor(vers, "id", "datetime_updated", "_next_t")
    t, nxt = F.col("datetime_updated"), F.col("_next_t")
    return chained.select(
        "id",
        surrogate_key("id", "datetime_updated").alias("customer_surrogate_id"),
        *CUSTOMER_ATTRIBUTES,
        F.coalesce(nxt, t).alias("datetime_updated"),
        nxt.isNull().alias("current"),
        t.alias("valid_from"),
        F.coalesce(nxt, open_end()).alias("valid_to"),
        *(keep or []))


def scd2_dimension(customer_feed: DataFrame) -> DataFrame:
    """The dimension after folding every batch of the feed, in label order."""
    return chain_versions(versions(customer_feed)).select(*DIMENSION_COLUMNS)


def close_removed_customers(customer_feed: DataFrame, removals: DataFrame) -> DataFrame:
    """The dimension in which a removal notice (id, removed_at) ends a customer's open version.

    A version ends at the customer's next version or notice, whichever comes first, so a
    removed customer has no current version until a newer one arrives.  Versions and
    notices form one sequence of times per customer; a notice at the time of a version
    ends the one before it.
    """
    vers = versions(customer_feed).select("id", "datetime_updated", *CUSTOMER_ATTRIBUTES, F.lit(True).alias("_version"))
    notices = removals.where("id IS NOT NULL AND removed_at IS NOT NULL").select(
        "id", F.col("removed_at").alias("datetime_updated"), F.lit(False).alias("_version"))
    times = (vers.unionByName(notices, allowMissingColumns=True).groupBy("id", "datetime_updated")
             .agg(F.max(F.struct("_version", *CUSTOMER_ATTRIBUTES)).alias("_top")))
    chained = chain_versions(times.select("id", "datetime_updated", "_top.*"), keep=["_version"])
    return chained.where("_version").select(*DIMENSION_COLUMNS)


def current_customers(customer_feed: DataFrame) -> DataFrame:
    """Each customer's current version: the greatest update time over all batches.

    A partial aggregate per id (no window), so a customer with many
    versions is reduced map-side.
    """
    vers = versions(customer_feed)
    top = vers.groupBy("id").agg(F.max(F.struct(
        "datetime_updated", *CUSTOMER_ATTRIBUTES)).alias("_c"))
    return top.select(
        "id",
        surrogate_key(F.col("id"), F.col("_c.datetime_updated")).alias("customer_surrogate_id"),
        *[F.col(f"_c.{a}").alias(a) for a in CUSTOMER_ATTRIBUTES],
        F.col("_c.datetime_updated").alias("valid_from"))


def surrogate_keys(customer_feed: DataFrame) -> DataFrame:
    """The key of every distinct (id, datetime_updated) pair, NULL pairs included."""
    pairs = customer_feed.select("id", "datetime_updated").distinct()
    return pairs.withColumn("customer_surrogate_id", surrogate_key("id", "datetime_updated"))


# ---------------------------------------------------------------------------
# What each batch changes, against the dimension of all earlier batches.


def _incoming_with_prior(customer_feed: DataFrame) -> DataFrame:
    """Distinct usable rows of each batch joined to the customer's state before the batch."""
    incoming = usable_rows(customer_feed).drop("landed_at").distinct()
    before = timeline(customer_feed).select("id", "batch_label", "prev_t", "prev")
    return incoming.join(before, ["id", "batch_label"], "left")


def _opened(rows: DataFrame) -> DataFrame:
    return rows.select(
        "batch_label", "id",
        surrogate_key("id", "datetime_updated").alias("customer_surrogate_id"),
        *CUSTOMER_ATTRIBUTES, "datetime_updated",
        F.lit(True).alias("current"),
        F.col("datetime_updated").alias("valid_from"),
        open_end().alias("valid_to"))


def changes_unmatched(customer_feed: DataFrame) -> DataFrame:
    """Incoming rows that supersede no current version: new ids, replays, stale rows."""
    rows = _incoming_with_prior(customer_feed)
    return _opened(rows.where(F.col("prev_t").isNull()
                              | (F.col("prev_t") >= F.col("datetime_updated"))))


def changes_superseding(customer_feed: DataFrame) -> DataFrame:
    """Incoming rows strictly newer than the customer's current version, opened as current."""
    rows = _incoming_with_prior(customer_feed)
    return _opened(rows.where(F.col("prev_t") < F.col("datetime_updated")))


def changes_expired(customer_feed: DataFrame) -> DataFrame:
    """The current versions that newer incoming rows close, one per (version, newer row)."""
    rows = _incoming_with_prior(customer_feed).where(F.col("prev_t") < F.col("datetime_updated"))
    return rows.select(
        "batch_label", "id",
        surrogate_key(F.col("id"), F.col("prev_t")).alias("customer_surrogate_id"),
        *[F.col(f"prev.{a}").alias(a) for a in CUSTOMER_ATTRIBUTES],
        F.col("datetime_updated"),
        F.lit(False).alias("current"),
        F.col("prev_t").alias("valid_from"),
        F.col("datetime_updated").alias("valid_to"))


def change_set(customer_feed: DataFrame) -> DataFrame:
    """All three kinds of change per batch, repeats kept, tagged by ``change``.

    Each incoming row is classified once: it opens a version and, if it supersedes the
    current one, closes that.
    """
    rows = _incoming_with_prior(customer_feed)
    supersedes = F.coalesce(F.col("prev_t") < F.col("datetime_updated"), F.lit(False))
    opens, t = F.col("_opens"), F.col("datetime_updated")
    own, prior = F.struct(*CUSTOMER_ATTRIBUTES), F.struct(*[F.col(f"prev.{a}").alias(a) for a in CUSTOMER_ATTRIBUTES])
    both = rows.withColumn("_opens", F.explode(F.when(supersedes, F.array(F.lit(True), F.lit(False)))
                                               .otherwise(F.array(F.lit(True)))))
    valid_from = F.when(opens, t).otherwise(F.col("prev_t"))
    return both.select(
        "batch_label", "id", valid_from.alias("valid_from"), F.when(opens, own).otherwise(prior).alias("_attributes"),
        t.alias("datetime_updated"), opens.alias("current"), F.when(opens, open_end()).otherwise(t).alias("valid_to"),
        F.when(~opens, "expired").when(supersedes, "superseding").otherwise("unmatched").alias("change"),
    ).select("batch_label", "id", surrogate_key("id", "valid_from").alias("customer_surrogate_id"), "_attributes.*",
             "datetime_updated", "current", "valid_from", "valid_to", "change")


def stale_rows(customer_feed: DataFrame) -> DataFrame:
    """Incoming rows older than the customer's current version before their batch."""
    rows = _incoming_with_prior(customer_feed).where(F.col("datetime_updated") < F.col("prev_t"))
    return rows.select("batch_label", "id", "datetime_updated", "state_id",
                       F.col("prev_t").alias("current_before"))


# ---------------------------------------------------------------------------
# Point-in-time views.


def versions_at_cutoffs(dimension: DataFrame, calendar: DataFrame) -> DataFrame:
    """For each calendar cutoff and customer, the version valid at that instant.

    Versions and cutoffs meet on the calendar months they share, so a version
    is only compared with cutoffs near its interval.
    """
    cal = calendar.select("batch_label", "cutoff_at").where(F.col("cutoff_at").isNotNull())
    lo, hi = cal.select(F.min("cutoff_at")).scalar(), cal.select(F.max("cutoff_at")).scalar()
    clipped = dimension.where((F.col("valid_from") <= hi) & (F.col("valid_to") > lo))
    months = clipped.withColumn("_month", F.explode(F.sequence(
        F.trunc(F.greatest(F.col("valid_from"), lo), "month"),
        F.trunc(F.least(F.col("valid_to"), hi), "month"),
        F.expr("INTERVAL 1 MONTH"))))
    in_interval = ((F.col("valid_from") <= F.col("cutoff_at"))
                   & (F.col("cutoff_at") < F.col("valid_to")))
    return (months.join(cal.withColumn("_month", F.trunc("cutoff_at", "month")), "_month")
            .where(in_interval).drop("_month"))


def customer_as_of(customer_feed: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every customer's version valid at each scheduled cutoff."""
    dim = scd2_dimension(customer_feed)
    return versions_at_cutoffs(dim, calendar).select(
        "batch_label", "id", "customer_surrogate_id", "state_id", "valid_from")


def dimension_integrity(dimension: DataFrame) -> DataFrame:
    """One row of invariant counts: current rows per id, interval gaps, key reuse."""
    per_id = dimension.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("current").cast("long")).alias("n_current"))
    ids = per_id.agg(F.count(F.lit(1)).alias("ids"),
                     F.sum(F.col("n")).alias("versions"),
                     F.count_if(F.coalesce(F.col("n_current"), F.lit(0)) != 1).alias("bad_current"))
    succ = with_successor(dimension.select("id", "valid_from", "valid_to", "current"),
                          "id", "valid_from", "_next_from")
    gaps = succ.select(F.count_if(
        ~F.col("current") & ~F.col("valid_to").eqNullSafe(F.col("_next_from"))))
    dups = (dimension.groupBy("customer_surrogate_id").count()
            .select(F.count_if(F.col("count") > 1)))
    row = ids.select("*", gaps.scalar().alias("gaps"), dups.scalar().alias("duplicate_keys"))
    return row.select(
        F.coalesce(F.col("versions"), F.lit(0)).cast("long").alias("versions"),
        F.col("ids").cast("long").alias("ids"),
        F.col("bad_current").cast("long").alias("bad_current"),
        F.col("gaps").cast("long").alias("gaps"),
        F.col("duplicate_keys").cast("long").alias("duplicate_keys"),
        ((F.col("bad_current") == 0) & (F.col("gaps") == 0)
         & (F.col("duplicate_keys") == 0)).alias("passed"))


# ---------------------------------------------------------------------------
# Folding new batches into a stored dimension (the pipeline's silver step).


class ConflictingVersions(ValueError):
    """Rows of one load disagree about the attributes of one version."""


def check_source_versions(rows: DataFrame) -> None:
    """Raise if two different rows of one batch share (id, datetime_updated)."""
    clashes = (rows.select("batch_label", "id", "datetime_updated", *CUSTOMER_ATTRIBUTES)
               .distinct().groupBy("batch_label", "id", "datetime_updated").count()
               .where(F.col("count") > 1).limit(5).collect())
    if clashes:
        sample = ", ".join(f"{r.id}@{r.datetime_updated} in {r.batch_label}" for r in clashes)
        raise ConflictingVersions(f"conflicting rows for customer versions: {sample}")


def _sendings(incoming: DataFrame) -> DataFrame:
    """(id, datetime_updated, sent): what each batch sent for the version, by batch label."""
    entry = F.struct(F.col("batch_label").alias("label"), *CUSTOMER_ATTRIBUTES)
    return (usable_rows(incoming).groupBy("id", "datetime_updated", "batch_label")
            .agg(F.max(entry).alias("_entry"))
            .groupBy("id", "datetime_updated").agg(F.sort_array(F.collect_list("_entry")).alias("sent")))


def _with_attributes(rows: DataFrame) -> DataFrame:
    """Add the attributes that the greatest batch label in ``sent`` gave."""
    newest = F.element_at("sent", -1)
    return rows.select("*", *[newest[a].alias(a) for a in CUSTOMER_ATTRIBUTES])


def fold(stored: DataFrame, incoming: DataFrame, one_task: bool = False) -> DataFrame:
    """The dimension rows that change when ``incoming`` (one or more batches) is folded in.

    ``stored`` has the dimension columns and ``sent_in``, the newest batch that sent
    the version; it may be limited to parts that hold all versions of the incoming
    customers.  Rows with a NULL id or update time are rejected.  The greatest batch
    label decides a version's attributes, in whatever order batches are folded, so an
    old batch that runs again undoes no later correction.

    ``changed`` marks new, closed and corrected versions; a version that was only
    sent again as it was gets a new ``sent_in`` and no mark.

    ``one_task`` saves the shuffles where all rows are few.
    """
    new = versions(incoming).select("id", "datetime_updated", *CUSTOMER_ATTRIBUTES,
                                    F.col("attrs_label").alias("sent_in"), F.lit(True).alias("_new"))
    history = stored.join(new.select("id").distinct(), "id", "left_semi")
    # Stored versions are named by valid_from: closing one rewrites its datetime_updated.
    known = history.select("id", F.col("valid_from").alias("datetime_updated"), *CUSTOMER_ATTRIBUTES,
                           "sent_in", F.lit(False).alias("_new"))
    both = known.unionByName(new)
    newest = ((both.coalesce(1) if one_task else both).groupBy("id", "datetime_updated")
              .agg(F.max(F.struct("sent_in", "_new", *CUSTOMER_ATTRIBUTES)).alias("_top")))
    chained = chain_versions(newest.select("id", "datetime_updated", "_top.*").drop("_new"), ["sent_in"], one_task)
    compared = F.struct(*[c for c in DIMENSION_COLUMNS if c != "customer_surrogate_id"])
    old = history.select("customer_surrogate_id", compared.alias("_row"), F.col("sent_in").alias("_sent_in"))
    changed = ~compared.eqNullSafe(F.col("_row"))
    return (chained.join(old, "customer_surrogate_id", "left")
            .where(changed | ~F.col("sent_in").eqNullSafe(F.col("_sent_in")))
            .select(*DIMENSION_COLUMNS, "sent_in", changed.alias("changed")))


def rebuilt_dimension(incoming: DataFrame) -> DataFrame:
    """Fold every batch of ``incoming`` into an empty dimension; adds ``sent_in`` and ``partition``.

    ``partition`` is the newest batch that shaped the row: the one that sent
    its attributes or the one that first sent the version closing it.
    """
    vers = versions(incoming)
    closing = vers.select("id", F.col("datetime_updated").alias("valid_to"), F.col("first_label").alias("_closed_in"))
    # greatest() skips NULL, which stands for a version that is still open.
    return (chain_versions(vers.withColumnRenamed("attrs_label", "sent_in"), keep=["sent_in"])
            .join(closing, ["id", "valid_to"], "left")
            .select(*DIMENSION_COLUMNS, "sent_in", F.greatest("sent_in", "_closed_in").alias("partition")))


def version_history(incoming: DataFrame) -> DataFrame:
    """The dimension after every batch of ``incoming``, with ``sent``: what each batch sent for a version."""
    return chain_versions(_with_attributes(_sendings(incoming)), keep=["sent"]).select(*DIMENSION_COLUMNS, "sent")


def current_rows(dimension: DataFrame) -> DataFrame:
    """The open version of each customer."""
    return dimension.where(F.col("current"))


__all__ = [
    "DIMENSION_COLUMNS", "CHANGE_COLUMNS", "chain_versions", "scd2_dimension", "close_removed_customers",
    "current_customers", "surrogate_keys", "changes_unmatched", "changes_superseding",
    "changes_expired", "change_set", "stale_rows", "versions_at_cutoffs",
    "customer_as_of", "dimension_integrity", "fold", "rebuilt_dimension",
    "version_history", "current_rows", "check_source_versions", "ConflictingVersions",
]
