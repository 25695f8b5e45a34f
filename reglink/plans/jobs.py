"""Jobs over a folder of tables, one per report or maintenance task.

Each job takes a ``SparkSession`` and the folder holding the tables
(``<root>/<table>.parquet``) and returns a DataFrame. Jobs that maintain a table write its
next state as a new snapshot under the session's shared checkpoint folder and return that
snapshot read back, so the result is what was stored. The default parameters are those of
the reports as run in production: contracts are evaluated as of 2025-03-22, maintenance runs
are stamped 2026-01-01 00:00 UTC.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reglink.functions.json import contact_columns, with_contact
from reglink.operators import contracts, coverage, duplicates, history, ingest, integrity, lookups, maintenance, matching
from reglink.operators import bitemporal, dependencies, growth, linkage, merging, overlaps, persons, quality, rates, spelling
from reglink.sources.schemas import SCHEMAS, USERS_SCHEMA
from reglink.sources.snapshots import SnapshotTable
from reglink.sources.tables import Tables
from reglink.sources.workdir import work_dir
from reglink.streaming.feeds import read_change_table
from reglink.streaming import monitor
from reglink.streaming.jobs import (
    read_link_state,
    read_subscription_state,
    start_match_stream,
    start_subscription_stream,
)

# Reference day of the contract reports.
AS_OF = _dt.date(2025, 3, 22)
# Time stamped on rows written by maintenance runs.
RUN_TS = _dt.datetime(2026, 1, 1, tzinfo=_dt.timezone.utc)
# Times of successive link maintenance runs: one at the start of each year.
YEARLY_RUNS = tuple(_dt.datetime(year, 1, 1, tzinfo=_dt.timezone.utc) for year in range(2024, 2028))
# Creation time given to users added by a bulk append.
NEW_USER_CREATED_AT = _dt.datetime(2026, 1, 1, tzinfo=_dt.timezone.utc)
# Register columns between which rules are sought; ``name`` is that of the street.
REGISTER_COLUMNS = ("egid", "esid", "house_number", "postal_code", "locality", "is_official", "name")
# The user promoted by the superuser grant, and the user fetched by the lookup.
SUPERUSER_ID = 36
LOOKUP_USER_ID = 1


def _register(t: Tables) -> DataFrame:
    return matching.register_keys(t.entrance, t.building, t.street)


def _stored_addresses(spark: SparkSession, t: Tables, job: str) -> DataFrame:
    """Fold the register to one row per address key and store it, for a stream to reuse."""
    store = SnapshotTable(spark, f"{work_dir(spark, job)}/register_by_address")
    store.write(matching.register_by_address(_register(t)))
    return store.read()


def _stored_register(spark: SparkSession, t: Tables, folder: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Build the register keys once and store them for jobs that read them more than once."""
    store = SnapshotTable(spark, f"{folder}/register_keys")
    store.write(matching.register_keys(t.entrance, t.building, t.street, carry=carry))
    return store.read()


# Address matching


def subscription_keys(spark: SparkSession, root: str) -> DataFrame:
    """Match keys of every subscription, from its contact JSON."""
    return matching.subscription_keys(Tables(spark, root).subscription)


def usable_buildings(spark: SparkSession, root: str) -> DataFrame:
    """Building ids with at least one usable status row."""
    return matching.usable_buildings(Tables(spark, root).building)


def register_keys(spark: SparkSession, root: str) -> DataFrame:
    """Match keys of every entrance of a usable building, stored as a table for the matchers."""
    t = Tables(spark, root)
    return _stored_register(spark, t, work_dir(spark, "register_keys"))


def pending_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    """Match keys of subscriptions that have no link row yet."""
    t = Tables(spark, root)
    return matching.pending_subscriptions(t.subscription, t.link)


def match_relaxed(spark: SparkSession, root: str) -> DataFrame:
    """Every candidate entrance of each pending subscription, town ignored."""
    t = Tables(spark, root)
    return matching.match_relaxed(t.subscription, t.link, _register(t))


def match_strict(spark: SparkSession, root: str) -> DataFrame:
    """For every subscription, the lowest entrance meeting address and town, or NULL."""
    t = Tables(spark, root)
    return matching.match_strict(t.subscription, _register(t))


def single_claim_entrances(spark: SparkSession, root: str) -> DataFrame:
    """Entrances claimed by exactly one relaxed candidate pair."""
    t = Tables(spark, root)
    return matching.single_claim_entrances(t.subscription, t.link, _register(t))


def pending_without_official(spark: SparkSession, root: str) -> DataFrame:
    """Pending subscriptions that no official entrance meets on the address."""
    t = Tables(spark, root)
    return matching.pending_without_official(t.subscription, t.link, _register(t))


def ambiguous_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    """Pending subscriptions with two or more relaxed candidates."""
    t = Tables(spark, root)
    return matching.ambiguous_subscriptions(t.subscription, t.link, _register(t))


def strict_relaxed_disagreements(spark: SparkSession, root: str) -> DataFrame:
    """Subscriptions meeting the register on the address but not on the town."""
    t = Tables(spark, root)
    return matching.strict_relaxed_disagreements(t.subscription, _register(t))


def candidate_review(spark: SparkSession, root: str) -> DataFrame:
    """Relaxed candidate pairs with typed town and register locality, for manual review."""
    t = Tables(spark, root)
    register = _stored_register(spark, t, work_dir(spark, "candidate_review"), carry=("locality",))
    return matching.candidate_review(t.subscription, t.link, register)


def unmatched_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """Why each running subscription without a usable link has none."""
    t = Tables(spark, root)
    return matching.unmatched_by_reason(t.subscription, t.link, _register(t))


def street_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Postal codes where one street key belongs to several streets."""
    t = Tables(spark, root)
    register = matching.register_keys(t.entrance, t.building, t.street, carry=("esid",))
    return matching.street_key_collisions(register)


def locality_pattern_hazards(spark: SparkSession, root: str) -> DataFrame:
    """Register entrances whose locality makes the strict town test lenient."""
    t = Tables(spark, root)
    register = matching.register_keys(t.entrance, t.building, t.street, carry=("locality",))
    return matching.locality_pattern_hazards(register)


def house_number_near_misses(spark: SparkSession, root: str) -> DataFrame:
    """Pending subscriptions without candidates that meet entrances when house-number spaces are ignored."""
    t = Tables(spark, root)
    register = _stored_register(spark, t, work_dir(spark, "house_number_near_misses"), carry=("house_number",))
    return matching.house_number_near_misses(t.subscription, t.link, register)


def misspelt_street_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Entrances within two edits of the typed street, for running subscriptions without a match."""
    t = Tables(spark, root)
    register = _stored_register(spark, t, work_dir(spark, "misspelt_street_candidates"), carry=("name",))
    return spelling.misspelt_street_candidates(t.subscription, t.link, register)


def link_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """How likely each candidate pair of subscription and entrance is a true match, estimated from all pairs."""
    t = Tables(spark, root)
    folder = work_dir(spark, "link_probabilities")
    register = _stored_register(spark, t, folder)
    keys, levels = SnapshotTable(spark, f"{folder}/subscription_keys"), SnapshotTable(spark, f"{folder}/street_levels")
    keys.write(matching.subscription_keys(t.subscription))
    levels.write(linkage.street_levels(keys.read(), register))
    model = linkage.estimate(linkage.pattern_counts(keys.read(), register, levels.read()))
    return linkage.link_probabilities(keys.read(), register, levels.read(), model)


def link_history(spark: SparkSession, root: str) -> DataFrame:
    """The entrance each subscription's address met over time, from its row and all its changes."""
    t = Tables(spark, root)
    return history.link_history(t.subscription, t.subscription_change, _register(t))


def links_as_known(spark: SparkSession, root: str) -> DataFrame:
    """The entrance each subscription's address met over time, as it was known at each time."""
    t = Tables(spark, root)
    return bitemporal.links_as_known(t.subscription, t.subscription_change, _register(t))


# Link table maintenance


def link_maintenance_runs(
    spark: SparkSession, root: str, runs: tuple[_dt.datetime, ...] = YEARLY_RUNS
) -> DataFrame:
    """Apply the change feed and refresh the links once per time in ``runs``, each from the last result.

    A run takes the changes received before its time that no earlier run took; the last one
    takes all that remain. The folded register is stored once and read by every run.
    """
    t = Tables(spark, root)
    folder = work_dir(spark, "link_maintenance_runs")
    register = _stored_addresses(spark, t, "link_maintenance_runs")
    subscriptions, links = SnapshotTable(spark, f"{folder}/subscription"), SnapshotTable(spark, f"{folder}/link")
    subscription, link = t.subscription, t.link
    received = F.col("received_at")
    for i, run_ts in enumerate(runs):
        due = F.lit(True) if i == 0 else received >= F.lit(runs[i - 1])
        due = due & (received < F.lit(run_ts)) if i < len(runs) - 1 else due | received.isNull()
        subscriptions.write(maintenance.apply_subscription_changes(subscription, t.subscription_change.where(due)))
        subscription = subscriptions.read(SCHEMAS["subscription"])
        links.write(maintenance.upsert_matches(link, matching.match_strict(subscription, register), run_ts=run_ts))
        link = links.read(SCHEMAS["link"])
    return link


def entrance_merge_map(spark: SparkSession, root: str) -> DataFrame:
    """Which entrances are one address and which of them is kept; stored beside the links moved by it."""
    t = Tables(spark, root)
    folder = work_dir(spark, "entrance_merge_map")
    merges = SnapshotTable(spark, f"{folder}/entrance_merge_map")
    merges.write(merging.entrance_merge_map(_register(t)))
    SnapshotTable(spark, f"{folder}/link").write(merging.move_links(t.link, merges.read(), RUN_TS))
    return merges.read()


def strict_match_refresh(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Upsert the strict match of every subscription into the link table.

    With a ``state`` folder, each run goes on from the table that the last one left there. By
    default the run starts from the given link table in a folder of its own.
    """
    t = Tables(spark, root)
    new = matching.match_strict(t.subscription, _register(t))
    store = SnapshotTable(spark, f"{state or work_dir(spark, 'strict_match_refresh')}/link")
    current = store.read(SCHEMAS["link"]) if store.latest() else t.link
    store.write(maintenance.upsert_matches(current, new, run_ts=RUN_TS))
    return store.read(SCHEMAS["link"])


def relaxed_match_append(spark: SparkSession, root: str, on_ambiguous: str = "min") -> DataFrame:
    """Append the smallest relaxed candidate of each pending subscription."""
    t = Tables(spark, root)
    pairs = matching.match_relaxed(t.subscription, t.link, _register(t))
    next_state = maintenance.append_matches(t.link, pairs, run_ts=RUN_TS, on_ambiguous=on_ambiguous)
    store = SnapshotTable(spark, f"{work_dir(spark, 'relaxed_match_append')}/link")
    store.write(next_state)
    return store.read(SCHEMAS["link"])


def link_change_preview(spark: SparkSession, root: str) -> DataFrame:
    """What a strict match refresh would change in the link table, per subscription."""
    t = Tables(spark, root)
    return maintenance.link_change_preview(t.link, matching.match_strict(t.subscription, _register(t)))


def subscription_apply_changes(spark: SparkSession, root: str) -> DataFrame:
    """Merge the change feed into the subscription table and store the result."""
    t = Tables(spark, root)
    merged = maintenance.apply_subscription_changes(t.subscription, t.subscription_change)
    store = SnapshotTable(spark, f"{work_dir(spark, 'subscription_apply_changes')}/subscription")
    store.write(merged)
    return store.read(SCHEMAS["subscription"])


def match_stream(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Run the change-feed match stream to the end of the feed and return the link table.

    With a ``state`` folder, a stopped or repeated run resumes after the last finished batch.
    """
    t = Tables(spark, root)
    folder = state or work_dir(spark, "match_stream")
    register = _stored_addresses(spark, t, "match_stream")
    changes = read_change_table(spark, root)
    q = start_match_stream(changes, t.link, register, f"{folder}/link", f"{folder}/checkpoint")
    q.awaitTermination()
    return read_link_state(spark, f"{folder}/link")


def subscription_stream_merge(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Run the subscription merge stream to the end of the feed and return the table.

    With a ``state`` folder, a stopped or repeated run resumes after the last finished batch.
    """
    t = Tables(spark, root)
    folder = state or work_dir(spark, "subscription_stream_merge")
    changes = read_change_table(spark, root)
    q = start_subscription_stream(changes, t.subscription, f"{folder}/subscription", f"{folder}/checkpoint")
    q.awaitTermination()
    return read_subscription_state(spark, f"{folder}/subscription")


def late_change_monitor(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """How many changes arrive each day, how late and after newer ones, from the feed read as a stream.

    With a ``state`` folder, a stopped or repeated run resumes after the last finished batch.
    """
    folder = state or work_dir(spark, "late_change_monitor")
    q = monitor.start_late_change_monitor(read_change_table(spark, root), f"{folder}/ledger", f"{folder}/checkpoint")
    q.awaitTermination()
    return monitor.late_change_report(monitor.read_ledger(spark, f"{folder}/ledger"))


# Coverage reports


def failed_running(spark: SparkSession, root: str) -> DataFrame:
    """Running subscriptions whose match failed, with their raw contact fields."""
    t = Tables(spark, root)
    return coverage.failed_running(t.subscription, t.link)


def attempted_running(spark: SparkSession, root: str) -> DataFrame:
    """Running subscriptions with any link row, failed ones included."""
    t = Tables(spark, root)
    return coverage.attempted_running(t.subscription, t.link)


def pending_with_contact(spark: SparkSession, root: str) -> DataFrame:
    """Subscriptions with a contact but no link row yet."""
    t = Tables(spark, root)
    return coverage.pending_with_contact(t.subscription, t.link)


def unresolved_running(spark: SparkSession, root: str) -> DataFrame:
    """Running subscriptions that are pending or failed: the manual linking work list."""
    t = Tables(spark, root)
    return coverage.unresolved_running(t.subscription, t.link)


def matches_with_entrance(spark: SparkSession, root: str) -> DataFrame:
    """Every link row with the columns of the entrance it points at."""
    t = Tables(spark, root)
    return coverage.matches_with_entrance(t.link, t.entrance)


def match_state_summary(spark: SparkSession, root: str) -> DataFrame:
    """Subscriptions counted per state and match state."""
    t = Tables(spark, root)
    return coverage.match_state_summary(t.subscription, t.link)


def subscriber_growth(spark: SparkSession, root: str) -> DataFrame:
    """Running subscriptions per month and postal code, and those that started, ended or moved."""
    t = Tables(spark, root)
    return growth.subscriber_growth(t.subscription, t.subscription_change)


def postal_code_match_rates(spark: SparkSession, root: str) -> DataFrame:
    """Share of subscriptions linked to an entrance, per typed postal code."""
    t = Tables(spark, root)
    return coverage.postal_code_match_rates(t.subscription, t.link)


def match_rates_incremental(
    spark: SparkSession, root: str, runs: tuple[_dt.datetime, ...] = YEARLY_RUNS
) -> DataFrame:
    """Match rates per postal code after all changes, brought up to date once per time in ``runs``.

    Each run adds the effect of the changes received since the one before to the stored counts;
    the last one takes all that remain.
    """
    t = Tables(spark, root)
    folder = work_dir(spark, "match_rates_incremental")
    counts, stored, changes = (SnapshotTable(spark, f"{folder}/{name}") for name in ("counts", "subscription", "subscription_change"))
    stored.write(rates.short_subscriptions(t.subscription))
    changes.write(rates.short_changes(t.subscription_change))
    counts.write(rates.first_counts(stored.read(), t.link))
    for since, until in zip((None, *runs[:-1]), (*runs[:-1], None)):
        added = rates.count_changes(stored.read(), t.link, changes.read(), since, until)
        counts.write(rates.add_counts(counts.read(), added))
    return rates.with_rate(counts.read())


def building_subscription_counts(spark: SparkSession, root: str) -> DataFrame:
    """Linked entrances, links and running subscriptions per building."""
    t = Tables(spark, root)
    return coverage.building_subscription_counts(t.link, t.entrance, t.subscription)


def standardised_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Each linked subscription's typed address beside its register address."""
    t = Tables(spark, root)
    return coverage.standardised_addresses(t.subscription, t.link, t.entrance, t.street)


def entrances_with_many_links(spark: SparkSession, root: str) -> DataFrame:
    """Entrances linked to two or more subscriptions."""
    t = Tables(spark, root)
    return coverage.entrances_with_many_links(t.link, t.entrance)


def stale_links(spark: SparkSession, root: str) -> DataFrame:
    """Links to entrances whose building is missing or no longer usable."""
    t = Tables(spark, root)
    return coverage.stale_links(t.link, t.entrance, t.building)


def matches_to_unofficial(spark: SparkSession, root: str) -> DataFrame:
    """Links to non-official entrances, with the official ones at the same address."""
    t = Tables(spark, root)
    return coverage.matches_to_unofficial(t.link, t.entrance)


# Duplicates


def official_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Official addresses repeated by house number, street name and postal code."""
    t = Tables(spark, root)
    return duplicates.official_duplicates(t.entrance, t.street)


def official_duplicates_by_locality(spark: SparkSession, root: str) -> DataFrame:
    """Official addresses repeated within one locality."""
    t = Tables(spark, root)
    return duplicates.official_duplicates_by_locality(t.entrance, t.street)


def duplicate_records(spark: SparkSession, root: str) -> DataFrame:
    """Entrance and street records sharing an address with another entrance."""
    t = Tables(spark, root)
    return duplicates.duplicate_records(t.entrance, t.street)


def duplicate_listing(spark: SparkSession, root: str) -> DataFrame:
    """Entrances with a shared address, by place, street and official flag, sorted by postal code."""
    t = Tables(spark, root)
    return duplicates.duplicate_listing(t.entrance, t.street)


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Repeated combinations of street id and place."""
    return duplicates.duplicate_keys(Tables(spark, root).entrance)


def duplicate_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Entrances on any street at the place of a repeated street-and-place combination."""
    return duplicates.duplicate_neighbours(Tables(spark, root).entrance)


def duplicate_entrances(spark: SparkSession, root: str) -> DataFrame:
    """Entrances repeating another entrance's street id and place, sorted by postal code."""
    return duplicates.duplicate_entrances(Tables(spark, root).entrance)


def duplicate_entrance_listing(spark: SparkSession, root: str) -> DataFrame:
    """Street id, place and official flag of each repeated entrance, repeats kept."""
    return duplicates.duplicate_entrance_listing(Tables(spark, root).entrance)


def register_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Entrances that break a rule between register columns; the rules that hold are stored as a table."""
    t = Tables(spark, root)
    folder = work_dir(spark, "register_dependencies")
    entrances = SnapshotTable(spark, f"{folder}/entrance")
    entrances.write(t.entrance.join(t.street.select("esid", "name"), "esid", "left").select("egaid", *REGISTER_COLUMNS))
    found = dependencies.dependencies(entrances.read(), REGISTER_COLUMNS)
    rules = [(",".join(by), of, rows, broken) for part in found for (by, of), (rows, broken) in part.rules.items()]
    SnapshotTable(spark, f"{folder}/rules").write(
        spark.createDataFrame(rules, "determinant string, dependent string, entrances bigint, broken bigint")
    )
    single, double = (dependencies.broken_rows(entrances.read(), "egaid", REGISTER_COLUMNS, part) for part in found)
    return single.union(double)


def similar_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Subscriptions that one person holds at one address, also under different spellings of the name."""
    t = Tables(spark, root)
    store = SnapshotTable(spark, f"{work_dir(spark, 'similar_contacts')}/named_contacts")
    store.write(persons.named_contacts(t.subscription, _register(t)))
    return persons.similar_contacts(store.read())


def building_status_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Building ids listed more than once, with their distinct statuses."""
    return duplicates.building_status_conflicts(Tables(spark, root).building)


def duplicate_circuit_ids(spark: SparkSession, root: str) -> DataFrame:
    """Provider circuit numbers used by more than one circuit record."""
    return duplicates.duplicate_circuit_ids(Tables(spark, root).circuit)


def change_feed_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Change-feed rows delivered more than once."""
    return duplicates.change_feed_duplicates(Tables(spark, root).subscription_change)


def attachment_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Attachment keys received more than once, and whether the copies differ."""
    return duplicates.attachment_conflicts(Tables(spark, root).attachment)


# Lookups (probes are taken from the data, as a user would pick a record to inspect)


def lookup_exact(spark: SparkSession, root: str) -> DataFrame:
    """Entrances equal on raw street name, house number and postal code to a probe address."""
    t = Tables(spark, root)
    probe = (
        t.entrance.where(F.col("house_number").isNotNull() & F.col("postal_code").isNotNull())
        .join(t.street.select("esid", "name"), "esid")
        .orderBy("egaid")
        .select("name", "house_number", "postal_code")
        .first()
    )
    if probe is None:
        return lookups.lookup_exact(t.entrance, t.street, "", "", -1).limit(0)
    return lookups.lookup_exact(t.entrance, t.street, probe.name, probe.house_number, probe.postal_code)


def lookup_normalised(spark: SparkSession, root: str) -> DataFrame:
    """Official entrances meeting a typed probe address on normalised keys."""
    t = Tables(spark, root)
    probe = (
        t.entrance.where(F.col("is_official") & F.col("house_number").isNotNull() & F.col("postal_code").isNotNull())
        .join(t.street.where(F.col("abbreviation").isNotNull()).select("esid", "abbreviation"), "esid")
        .orderBy("egaid")
        .select(
            F.upper("abbreviation").alias("street"),
            F.concat(F.lit(" "), F.upper("house_number"), F.lit(" ")).alias("house"),
            F.concat(F.col("postal_code").cast("string"), F.lit("12")).alias("zip"),
        )
        .first()
    )
    if probe is None:
        return lookups.lookup_normalised(t.entrance, t.street, "", "", "").limit(0)
    return lookups.lookup_normalised(t.entrance, t.street, probe.street, probe.house, probe.zip)


def matches_for_entrance(spark: SparkSession, root: str) -> DataFrame:
    """Link rows of the entrance with the most links."""
    t = Tables(spark, root)
    probe = (
        t.link.where(F.col("egaid").isNotNull())
        .groupBy("egaid")
        .count()
        .orderBy(F.col("count").desc(), F.col("egaid").asc())
        .first()
    )
    if probe is None:
        return t.link.limit(0)
    return lookups.matches_for_entrance(t.link, probe.egaid)


def lookup_by_key(spark: SparkSession, root: str) -> DataFrame:
    """The link row of one subscription id."""
    t = Tables(spark, root)
    smallest = t.link.agg(F.min("subscription_id")).first()[0]
    return lookups.lookup_by_key(t.link, "subscription_id", smallest)


def lookup_user(spark: SparkSession, root: str) -> DataFrame:
    """One application user by id."""
    return lookups.lookup_by_key(Tables(spark, root).app_user, "id", LOOKUP_USER_ID)


# Contracts and spend


def with_contract_expiry(spark: SparkSession, root: str) -> DataFrame:
    """Store circuits with their expiry for the expiry reports (invalid texts read as NULL)."""
    t = Tables(spark, root)
    store = SnapshotTable(spark, f"{work_dir(spark, 'with_contract_expiry')}/circuit_expiry")
    store.write(contracts.with_contract_expiry(t.circuit, on_invalid="null"))
    return store.read()


def expiring_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Circuits whose contract ended or ends within three and a half months."""
    return contracts.expiring_contracts(Tables(spark, root).circuit, AS_OF, on_invalid="null")


def expiry_report(spark: SparkSession, root: str) -> DataFrame:
    """Expiring contracts with provider, type and A-side termination."""
    t = Tables(spark, root)
    return contracts.expiry_report(t.circuit, t.provider, t.circuit_type, t.termination, AS_OF, on_invalid="null")


def expand_custom_fields(spark: SparkSession, root: str) -> DataFrame:
    """The six circuit custom fields as typed columns."""
    return contracts.expand_custom_fields(Tables(spark, root).circuit)


def expand_contact_fields(spark: SparkSession, root: str) -> DataFrame:
    """The six subscription contact fields as text columns."""
    sub = with_contact(Tables(spark, root).subscription.select("id", "contact"))
    return sub.select("id", *contact_columns(F.col("_contact")))


def customer_total_spent(spark: SparkSession, root: str) -> DataFrame:
    """Total order value per customer, NULL without orders."""
    t = Tables(spark, root)
    return contracts.customer_total_spent(t.customer, t.orders)


def invalid_contract_dates(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine circuits with unreadable expiry apart from the clean expiry table."""
    t = Tables(spark, root)
    folder = work_dir(spark, "invalid_contract_dates")
    clean, bad = contracts.split_contract_dates(t.circuit)
    SnapshotTable(spark, f"{folder}/circuit_expiry").write(clean)
    store = SnapshotTable(spark, f"{folder}/circuit_quarantine")
    store.write(bad)
    return contracts.invalid_contract_dates(store.read(SCHEMAS["circuit"]))


def provider_recurring_charges(spark: SparkSession, root: str) -> DataFrame:
    """Monthly recurring charges of active circuits per provider."""
    t = Tables(spark, root)
    return contracts.provider_recurring_charges(t.circuit, t.provider)


def expiring_by_provider_month(spark: SparkSession, root: str) -> DataFrame:
    """Expiring contracts per provider and expiry month."""
    t = Tables(spark, root)
    return contracts.expiring_by_provider_month(t.circuit, t.provider, AS_OF, on_invalid="null")


def expiring_contract_charges(spark: SparkSession, root: str) -> DataFrame:
    """Monthly charges at stake in expiring contracts, per provider."""
    t = Tables(spark, root)
    return contracts.expiring_contract_charges(t.circuit, t.provider, AS_OF, on_invalid="null")


def overlapping_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Circuits whose term overlaps that of another one of the same provider at the same site."""
    t = Tables(spark, root)
    return overlaps.overlapping_contracts(t.circuit, t.termination)


def contract_cost_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Circuit charges per provider and calendar month, from service start to contract end."""
    t = Tables(spark, root)
    return contracts.contract_cost_schedule(t.circuit, t.provider)


# Integrity, ids and users


def _all_tables(t: Tables) -> dict[str, DataFrame]:
    names = ["entrance", "building", "street", "link", "subscription", "circuit", "provider",
             "circuit_type", "termination", "app_user"]
    return {n: t[n] for n in names}


def foreign_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Orphan rows per declared reference between the tables."""
    return integrity.foreign_key_audit(_all_tables(Tables(spark, root)))


def orphan_listing(spark: SparkSession, root: str) -> DataFrame:
    """Each row that breaks a declared reference, for repair."""
    return integrity.orphan_listing(_all_tables(Tables(spark, root)))


def id_high_water_marks(spark: SparkSession, root: str) -> DataFrame:
    """Largest id in use per table."""
    return integrity.id_high_water_marks(_all_tables(Tables(spark, root)))


def renumber_user_ids(spark: SparkSession, root: str) -> DataFrame:
    """Users numbered densely from 1, keeping the old id."""
    return integrity.renumber_ids(Tables(spark, root).app_user, "id", ["created_at", "id"])


def append_user_ids(spark: SparkSession, root: str) -> DataFrame:
    """Add a user for each distinct contact name not yet known, and store the user table."""
    t = Tables(spark, root)
    c = F.col("_contact")
    names = (
        with_contact(t.subscription.select("contact"))
        .select(F.concat(c.firstName, F.lit(" "), c.lastName).alias("name"))
        .where(F.col("name").isNotNull())
        .distinct()
        .join(t.app_user.where(F.col("name").isNotNull()).select("name"), "name", "left_anti")
        .select(
            "name",
            F.lit(False).alias("is_superuser"),
            F.lit(NEW_USER_CREATED_AT).cast("timestamp").alias("created_at"),
        )
    )
    users = maintenance.append_with_ids(t.app_user, names, "id", ["name"])
    store = SnapshotTable(spark, f"{work_dir(spark, 'append_user_ids')}/app_user")
    store.write(users)
    return store.read(SCHEMAS["app_user"])


def superuser_grant(spark: SparkSession, root: str) -> DataFrame:
    """Make one user a superuser and store the user table."""
    t = Tables(spark, root)
    updated = maintenance.update_where(t.app_user, F.col("id") == SUPERUSER_ID, {"is_superuser": True})
    store = SnapshotTable(spark, f"{work_dir(spark, 'superuser_grant')}/app_user")
    store.write(updated)
    return store.read(SCHEMAS["app_user"])


def users_create_insert_fetch(spark: SparkSession, root: str) -> DataFrame:
    """Create a user table, insert the known names with serial ids and fetch id 1."""
    t = Tables(spark, root)
    store = SnapshotTable(spark, f"{work_dir(spark, 'users_create_insert_fetch')}/users")
    store.create_empty(USERS_SCHEMA)
    names = t.app_user.where(F.col("name").isNotNull()).select("name").distinct()
    store.write(maintenance.append_with_ids(store.read(USERS_SCHEMA), names, "id", ["name"], id_type="int"))
    return lookups.lookup_by_key(store.read(USERS_SCHEMA), "id", 1)


# Quality and ingestion


def contact_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Split subscriptions into clean and quarantined tables and return the quarantined."""
    t = Tables(spark, root)
    folder = work_dir(spark, "contact_quarantine")
    clean, bad = quality.split_contacts(t.subscription)
    SnapshotTable(spark, f"{folder}/subscription").write(clean)
    store = SnapshotTable(spark, f"{folder}/subscription_quarantine")
    store.write(bad)
    return store.read(SCHEMAS["subscription"])


def quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Data-quality counts across the address and circuit tables."""
    t = Tables(spark, root)
    return quality.quality_summary(t.subscription, t.link, t.entrance, t.street, t.circuit)


def attachment_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the received attachments into a new, empty attachment store."""
    t = Tables(spark, root)
    store = SnapshotTable(spark, f"{work_dir(spark, 'attachment_ingest')}/attachment")
    store.create_empty(SCHEMAS["attachment"])
    store.write(ingest.ingest_attachments(t.attachment, store.read(SCHEMAS["attachment"])))
    return store.read(SCHEMAS["attachment"])
