"""Product (ASIN) usage metering over a validity-interval history.

``segment_version`` holds one row per product of a version of a segment, valid from ``created_at``
until ``inactive_at`` (NULL = still valid). For each reporting period with window ``[lo, hi]``::

    V        = versions of non-demo segments
    Live     = V with created_at <= hi and (inactive_at is null or inactive_at > lo)
    Gone     = product_ids of V with lo <= inactive_at <= hi
    Baseline = version_ids of Live rows of migrated segments (cobalt_segment_id set) whose
               created_at is the earliest among that segment's Live rows (all ties)
    Paused   = Live with paused_at < lo and (inactive_at is null or inactive_at > hi)
               and version_id NOT IN Baseline
    Billable = Live rows of existing organizations with
               product_id NOT IN Gone
               AND NOT (product_id IN Paused.product_id AND segment_id IN Paused.segment_id)
               AND version_id NOT IN Baseline
    usage    = count(distinct product_id) of Billable per owning organization

The rules are applied as the billing system has always applied them, including behaviour that is
easy to misread:

* Exclusions cross tenants: no set is scoped to an organization, so one tenant deactivating a
  product removes it from every tenant's count for the period.
* The pause rule is ``NOT (p IN P AND s IN S)`` over two independent sets, not pairs: an unpaused
  version falls when its product is paused anywhere and its segment holds any paused version.
* ``NOT IN`` is null-aware: a NULL in Gone or Baseline empties Billable for the whole period.
* The baseline is the earliest version live *in the period*, so it moves as old versions end.

A version is one row with the stretch of periods in which it is live, and so is every member of
an exclusion set (see :mod:`meterwise.functions.stretches`). Exclusions are cut from the versions'
stretches, and rows are multiplied only where a result lists periods.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.functions import stretches
from meterwise.functions.periods import Periods, ts_lit
from meterwise.session import materialize
from meterwise.sources.warehouse import spread

TENANT = ("organization_id",)

LIVE_COLUMNS = (
    "period", "version_id", "segment_id", "product_id", "created_at", "inactive_at", "paused_at",
    "organization_id", "cobalt_segment_id",
)


def product_versions(segment_version: DataFrame, segment: DataFrame) -> DataFrame:
    """V: version rows of non-demo segments, with the segment's owner and migration id.

    Rows of unknown segments are not in V.
    """
    segments = segment.where(F.col("is_demo") == 0).select(
        F.col("id").alias("segment_id"), "organization_id", "cobalt_segment_id"
    )
    return segment_version.join(segments, "segment_id", "inner")


def live_versions(segment_version: DataFrame, segment: DataFrame, periods: Periods) -> DataFrame:
    """Live: one row per (period, V row) whose validity overlaps the period's window."""
    live = live_stretches(segment_version, segment, periods)
    return live.withColumn("period", periods.each()).select(*LIVE_COLUMNS)


def live_stretches(segment_version: DataFrame, segment: DataFrame, periods: Periods) -> DataFrame:
    """V rows live in some period, with the stretch from the ``first`` to the ``last`` such period.

    Literal bounds of the whole range reach the scan.
    """
    versions = spread(segment_version.where(
        (F.col("created_at") <= ts_lit(periods.last_hi))
        & (F.col("inactive_at").isNull() | (F.col("inactive_at") > ts_lit(periods.first_lo)))
    ))
    live = product_versions(versions, segment).withColumns({
        "first": F.greatest(periods.reached_by(F.col("created_at")), F.lit(0)),
        "last": F.least(periods.entered_by(F.col("inactive_at")), F.lit(periods.count - 1)),
    })
    return live.where("first <= last")


def _deactivated(segment_version: DataFrame, segment: DataFrame, periods: Periods, scope: Sequence[str] = ()) -> DataFrame:
    """Gone: distinct products of V rows with ``lo <= inactive_at <= hi``, each with that one period."""
    ended = F.col("inactive_at")
    versions = segment_version.where(ended.between(ts_lit(periods.first_lo), ts_lit(periods.last_hi)))
    gone = product_versions(versions, segment).where(ended <= periods.hi(periods.truncate(ended)))
    number = periods.number(periods.truncate(ended))
    return gone.select(*scope, "product_id", number.alias("first"), number.alias("last")).distinct()


def deactivated_products(segment_version: DataFrame, segment: DataFrame, periods: Periods) -> DataFrame:
    """Gone: distinct (period, product_id) of V rows with ``lo <= inactive_at <= hi``.

    There is no ``created_at`` test, so a version created after the window still counts. A NULL
    product id is its own row. In instant mode this is ``inactive_at`` exactly at midnight.
    """
    return _deactivated(segment_version, segment, periods).select(periods.start("first").alias("period"), "product_id")


def _baseline(live: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Baseline: version ids of each migrated segment's earliest live rows, all ties included.

    A version is the earliest one live from the period after the last in which any version created
    before it is live. So it takes one look at how long earlier versions last, not one per period.
    """
    version = live.where(F.col("cobalt_segment_id").isNotNull()).groupBy(*scope, "segment_id", "version_id", "created_at", "first").agg(F.max("last").alias("last"))
    created = version.groupBy("segment_id", "created_at").agg(F.max("last").alias("until"))
    earlier = stretches.largest_before(created, ["segment_id"], "created_at", "until").select("segment_id", "created_at", "before")
    later = version.join(earlier, ["segment_id", "created_at"]).withColumn("first", F.greatest("first", F.col("before") + 1))
    return later.where("first <= last").select(*scope, "version_id", "first", "last").distinct()


class UsageSets:
    """The exclusion sets of the usage rule over a range of periods, each member with its stretches.

    ``scope`` is empty for the billing rule, where sets cross tenants, or ``("organization_id",)``
    for one tenant's own sets.

    Each set feeds several joins, so it is written once to a fresh folder of the shared folder. The
    far larger history isn't stored. Every call reads the sources anew, so a replaced file counts at
    once.
    """

    def __init__(self, segment_version: DataFrame, segment: DataFrame, periods: Periods, scope: Sequence[str] = (),
                 live: DataFrame | None = None):
        self.periods = periods
        self.scope = list(scope)
        # Live rows do not depend on the scope, so sets of another scope may share them.
        self.live = live if live is not None else live_stretches(segment_version, segment, periods)
        self.gone = materialize(_deactivated(segment_version, segment, periods, scope), "usage_sets")
        self.baseline = materialize(_baseline(self.live, scope), "usage_sets")
        self.baseline_lists = stretches.listed(self.baseline, [*scope, "version_id"], "baseline")
        self.paused = materialize(self._paused(), "usage_sets")

    def _paused(self) -> DataFrame:
        """Paused: product and segment of live rows paused before the window and valid after it, with
        the stretches in which that holds and the version is not in the baseline."""
        paused = self.live.where(F.col("paused_at").isNotNull()).join(self.baseline_lists, [*self.scope, "version_id"], "left")
        left = stretches.remaining(self.pause(), F.coalesce("baseline", stretches.none()))
        return paused.select(*self.scope, "product_id", "segment_id", F.inline(left)).distinct().where("first <= last")

    def pause(self) -> Column:
        """The stretch in which a live row was paused before each window and is valid after it."""
        return F.struct(
            F.greatest("first", self.periods.number(self.periods.truncate(F.col("paused_at"))) + 1).alias("first"),
            F.least("last", self.periods.over_by(F.col("inactive_at"))).alias("last"),
        )

    def _with_facts(self, rows: DataFrame) -> DataFrame:
        """Add what holds for whole periods: ``_any_gone`` (some product is deactivated), ``_void``
        (one without an id is) and ``_unknown`` (one without an id is paused).

        Without tenants that is at most three stretches per period, so they pass through the driver
        and become literals.
        """
        no_product = F.col("product_id").isNull()
        parts = {"_any_gone": self.gone, "_void": self.gone.where(no_product), "_unknown": self.paused.where(no_product)}
        facts = reduce(DataFrame.unionByName, [
            part.select(*self.scope, F.lit(name).alias("fact"), "first", "last") for name, part in parts.items()
        ])
        lists = stretches.listed(facts, [*self.scope, "fact"], "when")
        if self.scope:
            columns = [F.max(F.when(F.col("fact") == name, F.col("when"))).alias(name) for name in parts]
            return rows.join(lists.groupBy(*self.scope).agg(*columns), self.scope, "left")
        found = {row["fact"]: row["when"] for row in lists.collect()}
        return rows.withColumns({name: stretches.literal(found.get(name, [])) for name in parts})

    def cuts(self) -> DataFrame:
        """Live rows with the stretches that each exclusion cuts from them.

        ``deactivated``, ``paused`` and ``baseline`` concern the row's own product, segment and
        version; ``void`` holds periods that exclude every row. They follow SQL's ``NOT IN``, where
        a comparison with NULL is unknown and drops the row: a NULL among the deactivated products
        excludes all rows, one among the paused products all rows of paused segments, and a row
        without a product falls as soon as either set has any member.
        """
        no_product = F.col("product_id").isNull()
        gone = stretches.listed(self.gone.where(~no_product), [*self.scope, "product_id"], "_gone")
        paused = stretches.listed(self.paused.where(~no_product), [*self.scope, "product_id"], "_paused")
        segments = stretches.listed(self.paused, [*self.scope, "segment_id"], "_segment")
        rows = (
            self.live.join(gone, [*self.scope, "product_id"], "left").join(paused, [*self.scope, "product_id"], "left")
            .join(segments, [*self.scope, "segment_id"], "left").join(self.baseline_lists, [*self.scope, "version_id"], "left")
        )
        names = ("_gone", "_paused", "_segment", "baseline", "_any_gone", "_void", "_unknown")
        lists = {name: F.coalesce(name, stretches.none()) for name in names}
        by_product = stretches.common(F.concat(lists["_paused"], lists["_unknown"]), lists["_segment"])
        return self._with_facts(rows).select(
            *LIVE_COLUMNS[1:], "first", "last",
            F.when(no_product, lists["_any_gone"]).otherwise(lists["_gone"]).alias("deactivated"),
            F.when(no_product | (F.size(lists["_segment"]) == 0), lists["_segment"]).otherwise(by_product).alias("paused"),
            lists["baseline"].alias("baseline"),
            lists["_void"].alias("void"),
        )

    def billable(self) -> DataFrame:
        """Live rows with the stretches in which no exclusion holds, one row for each."""
        stretch = F.struct("first", "last")
        left = stretches.remaining(stretch, F.concat("deactivated", "paused", "baseline", "void"))
        return self.cuts().select(*LIVE_COLUMNS[1:], F.inline(left))


def migration_baseline_versions(segment_version: DataFrame, segment: DataFrame, periods: Periods) -> DataFrame:
    """Baseline: distinct (period, version_id) of each migrated segment's earliest live versions."""
    return _members(_baseline(live_stretches(segment_version, segment, periods)), "version_id", periods)


def paused_products(segment_version: DataFrame, segment: DataFrame, periods: Periods) -> DataFrame:
    """Distinct (period, product_id) of the Paused rows; a NULL product id is its own row."""
    return _members(UsageSets(segment_version, segment, periods).paused, "product_id", periods)


def paused_segments(segment_version: DataFrame, segment: DataFrame, periods: Periods) -> DataFrame:
    """Distinct (period, segment_id) of the Paused rows, a set independent of the products."""
    return _members(UsageSets(segment_version, segment, periods).paused, "segment_id", periods)


def _members(rows: DataFrame, member: str, periods: Periods) -> DataFrame:
    return stretches.disjoint(rows, [member]).select(periods.each().alias("period"), member)


def _of_tenants(rows: DataFrame, organization: DataFrame) -> DataFrame:
    """Rows of existing organizations."""
    return rows.join(organization.select(F.col("id").alias("organization_id")), "organization_id", "left_semi")


def billable_stretches(segment_version: DataFrame, segment: DataFrame, organization: DataFrame, periods: Periods) -> DataFrame:
    """Live rows of existing organizations, with the stretches of periods in which they are billed."""
    return _of_tenants(UsageSets(segment_version, segment, periods).billable(), organization)


def billable_versions(segment_version: DataFrame, segment: DataFrame, organization: DataFrame, periods: Periods) -> DataFrame:
    """Live rows that survive the deactivation, pause and baseline exclusions, once for each period."""
    billable = billable_stretches(segment_version, segment, organization, periods)
    return billable.withColumn("period", periods.each()).select(*LIVE_COLUMNS)


def _period_name(periods: Periods) -> str:
    return "month" if periods.mode == "month" else "day"


def asin_count_changes(segment_version: DataFrame, segment: DataFrame, organization: DataFrame, periods: Periods) -> DataFrame:
    """Billable distinct products per organization over time: one row per stretch of equal counts.

    Product ids compare as stored, so case and blanks distinguish them. The count is 0 where only
    versions without a product id are billable.
    """
    billable = billable_stretches(segment_version, segment, organization, periods)
    return stretches.running_counts(billable, ["organization_id"], "product_id", "asin_count")


def asin_counts(segment_version: DataFrame, segment: DataFrame, organization: DataFrame, periods: Periods) -> DataFrame:
    """Billable distinct products per organization and period."""
    changes = asin_count_changes(segment_version, segment, organization, periods)
    return changes.select(periods.each().alias(_period_name(periods)), "organization_id", "asin_count")


def asin_count_by_month(segment_version: DataFrame, segment: DataFrame, organization: DataFrame, start, end) -> DataFrame:
    """Billable distinct products per organization and calendar month of ``[start, end]``."""
    periods = Periods.months(start, end)
    return asin_counts(segment_version, segment, organization, periods)


def asin_count_as_of(segment_version: DataFrame, segment: DataFrame, organization: DataFrame, start, end) -> DataFrame:
    """Billable distinct products per organization at midnight of each day of ``[start, end]``."""
    periods = Periods.days(start, end)
    return asin_counts(segment_version, segment, organization, periods)


def asin_usage_daily_at_day(segment_version: DataFrame, segment: DataFrame, organization: DataFrame, start, end) -> DataFrame:
    """Billable distinct products per organization over each whole day of ``[start, end]``.

    The monthly rule at day level: a product with a version ending during the day counts for
    nobody, one created that day is live already and one paused that day still counts.
    """
    periods = Periods.whole_days(start, end)
    return asin_counts(segment_version, segment, organization, periods)


def billable_products_by_month(segment_version: DataFrame, segment: DataFrame, organization: DataFrame, start, end) -> DataFrame:
    """Invoice detail: each distinct non-NULL billable product of each organization and month."""
    periods = Periods.months(start, end)
    billable = billable_stretches(segment_version, segment, organization, periods).where(F.col("product_id").isNotNull())
    products = stretches.disjoint(billable, ["organization_id", "product_id"])
    return products.select(periods.each().alias("month"), "organization_id", "product_id")


def unbilled_products_by_month(segment_version: DataFrame, segment: DataFrame, organization: DataFrame, start, end) -> DataFrame:
    """Products an organization has live in a month but is not billed for, with every reason.

    ``deactivated``: a version with the product ended that month, at any tenant. ``paused``: the
    combined pause rule drops a row. ``baseline``: the product lies in a migrated segment's earliest
    version. ``month_void``: a version without a product id ended that month, which unbills all.
    """
    periods = Periods.months(start, end)
    cuts = _of_tenants(UsageSets(segment_version, segment, periods).cuts().where(F.col("product_id").isNotNull()), organization)
    reasons = {"deactivated": "deactivated", "paused": "paused", "baseline": "baseline", "void": "month_void"}
    words = range(-(-periods.count // stretches.WORD) or 1)

    def row_bits(word: int) -> list[Column]:
        """Months in which a row is billed, and those in which each reason cuts it, combined over a product's rows."""
        live = stretches.bits(F.array(F.struct("first", "last")), word)
        cut = [live.bitwiseAND(stretches.bits(F.col(name), word)) for name in reasons]
        billed = live.bitwiseAND(F.bitwise_not(reduce(Column.bitwiseOR, cut)))
        return [F.bit_or(found).alias(f"{name}_{word}") for name, found in zip(("billed", *reasons), (billed, *cut))]

    def unbilled(word: int) -> Column:
        """The word's months with a reason and without a billed row."""
        found = {name: F.col(f"{name}_{word}") for name in reasons}
        left = reduce(Column.bitwiseOR, found.values()).bitwiseAND(F.bitwise_not(f"billed_{word}"))
        months = F.filter(F.sequence(F.lit(0), F.lit(stretches.WORD - 1)), lambda n: F.getbit(left, n) == 1)
        return F.transform(months, lambda n: F.struct(
            periods.start(n + word * stretches.WORD).alias("month"), *[(F.getbit(found[name], n) == 1).alias(reasons[name]) for name in reasons]
        ))

    products = cuts.groupBy("organization_id", "product_id").agg(*[column for word in words for column in row_bits(word)])
    return products.select("organization_id", "product_id", F.inline(F.concat(*map(unbilled, words)))).select(
        "month", "organization_id", "product_id", *reasons.values()
    )


def product_tenant_counts(segment_version: DataFrame, segment: DataFrame, organization: DataFrame, start, end) -> DataFrame:
    """For each month and billable product, the number of organizations billing it."""
    detail = billable_products_by_month(segment_version, segment, organization, start, end)
    return detail.groupBy("month", "product_id").agg(F.count(F.lit(1)).alias("tenants"))


#: Sketch size (log2 of HLL buckets) for approximate counts; relative error about 1.04/sqrt(2^k).
APPROX_LG_K = 14


def _never_empty(column: str) -> Column:
    """The value behind a fixed prefix: a sketch leaves out empty strings, which count as products."""
    return F.concat(F.lit("="), F.col(column))


def asin_count_by_month_approx(segment_version: DataFrame, segment: DataFrame, organization: DataFrame, start, end, lg_k: int = APPROX_LG_K) -> DataFrame:
    """Approximate monthly billable distinct products per organization, from mergeable HLL sketches.

    The rows are exactly those of :func:`asin_count_by_month`; only the distinct count is
    estimated, from sketches aggregated map-side, so the distinct (month, org, product) triples are
    never shuffled. Small sets are counted exactly by the sketch's sparse mode.
    """
    periods = Periods.months(start, end)
    billable = billable_versions(segment_version, segment, organization, periods)
    return billable.groupBy(F.col("period").alias("month"), "organization_id").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(_never_empty("product_id"), lg_k)), F.lit(0)).cast("double").alias("approx_asin_count")
    )


def tracked_products_monthly_approx(segment_version: DataFrame, segment: DataFrame, start, end, lg_k: int = 16) -> DataFrame:
    """Approximate distinct products live in any tenant's non-demo segments, per month."""
    periods = Periods.months(start, end)
    live = live_versions(segment_version, segment, periods)
    return live.groupBy(F.col("period").alias("month")).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(_never_empty("product_id"), lg_k)), F.lit(0)).cast("double").alias("approx_products")
    )


def usage_null_poison_periods(segment_version: DataFrame, segment: DataFrame, spark, start, end, mode: str = "month") -> DataFrame:
    """Per period: whether Gone, Baseline or paused products hold a NULL.

    A NULL in Gone or Baseline empties every organization's usage for that period.
    """
    periods = Periods.of(mode, start, end)
    sets = UsageSets(segment_version, segment, periods)
    frame = periods.frame(spark).select("period")
    for df, column, name in (
        (sets.gone, "product_id", "gone_has_null"),
        (sets.baseline, "version_id", "baseline_has_null"),
        (sets.paused, "product_id", "paused_has_null"),
    ):
        void = stretches.disjoint(df.where(F.col(column).isNull()), []).select(periods.each().alias("period"), F.lit(True).alias(name))
        frame = frame.join(void, "period", "left")
    return frame.select(
        F.lit(mode).alias("mode"),
        "period",
        *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("gone_has_null", "baseline_has_null", "paused_has_null")],
    )


def pause_rule_drops(segment_version: DataFrame, segment: DataFrame, organization: DataFrame, start, end, mode: str = "month") -> DataFrame:
    """Live rows of existing organizations that the combined pause rule drops, though unpaused.

    The row passes the deactivation and baseline tests, is not itself a Paused row, and
    ``NOT (product IN P AND segment IN S)`` is not TRUE for it.
    """
    periods = Periods.of(mode, start, end)
    sets = UsageSets(segment_version, segment, periods)
    itself = F.when(F.col("paused_at").isNotNull(), F.array(sets.pause())).otherwise(stretches.none())
    itself = F.filter(itself, lambda stretch: stretch["first"] <= stretch["last"])
    otherwise = stretches.remaining(F.struct("first", "last"), F.concat("deactivated", "baseline", "void", itself))
    dropped = sets.cuts().where(F.size("paused") > 0).select(*LIVE_COLUMNS[1:], "paused", otherwise.alias("otherwise"))
    dropped = dropped.select(*LIVE_COLUMNS[1:], F.inline(stretches.common(F.col("otherwise"), F.col("paused"))))
    return _of_tenants(dropped, organization).withColumn("period", periods.each()).select(*LIVE_COLUMNS)


def cross_tenant_exclusions(segment_version: DataFrame, segment: DataFrame, organization: DataFrame, start, end) -> DataFrame:
    """Products an organization loses from monthly usage only because of other tenants.

    A (month, organization, product) is listed when the organization's own versions alone would
    bill the product (the rule applied to sets built from its own segments only) but the shared
    rule does not. Both rules read the same live rows.
    """
    periods = Periods.months(start, end)
    shared = UsageSets(segment_version, segment, periods)
    own = UsageSets(segment_version, segment, periods, TENANT, live=shared.live)
    product = ["organization_id", "product_id"]
    alone, billed = (
        stretches.disjoint(_of_tenants(sets.billable(), organization).where(F.col("product_id").isNotNull()), product)
        for sets in (own, shared)
    )
    billed = stretches.listed(billed, product, "billed")
    lost = stretches.remaining(F.struct("first", "last"), F.coalesce("billed", stretches.none()))
    lost = alone.join(billed, product, "left").select(*product, F.inline(lost))
    return lost.select(periods.each().alias("month"), *product)


def usage_by_segment_monthly(segment_version: DataFrame, segment: DataFrame, organization: DataFrame, start, end) -> DataFrame:
    """Billable distinct products per segment and month, behind each organization's monthly count.

    A product billed through two segments of one organization counts in both here but once in
    the organization's figure, so segment counts can sum to more than the organization's.
    """
    periods = Periods.months(start, end)
    billable = billable_stretches(segment_version, segment, organization, periods)
    counts = stretches.running_counts(billable, ["organization_id", "segment_id"], "product_id", "asin_count")
    return counts.select(periods.each().alias("month"), "organization_id", "segment_id", "asin_count")
