"""Linking subscriptions to register entrances.

A subscription's typed address meets a register entrance when the postal keys are equal,
the house keys are equal and the street key equals either the register's name key or its
abbreviation key. The strict match also needs the typed town key to contain the register
locality key, as an SQL ``LIKE '%' || location || '%'`` test.

Plan shape, chosen for skewed data at scale:

* The OR of two street keys becomes one equi-key: each register row is exploded into its
  distinct, non-NULL street keys, so the join hashes on (postal, house, street) and never
  falls back to a Cartesian product. A name equal to its abbreviation gives one key, not two.
* Rows with a NULL key part can match nothing. They are routed around the joins instead of
  being hashed together into one hot partition.
* Reports that only need counts, minimum or maximum per subscription join a register
  pre-aggregated per address key (and locality), so no subscription-entrance pair is ever
  materialised for them. Only ``match_relaxed`` and ``candidate_review``, whose output is
  the pairs, emit pairs.
* Per-subscription results come from a register folded to one row per address key, so the
  join itself yields one row per subscription. No aggregation sits above it, which leaves
  adaptive execution free to split a hot address across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reglink.functions.json import with_contact
from reglink.functions.keys import house_key, like_contains_pattern, postal_text, text_key, zip_key

# Building statuses that make a building unusable for linking.
EXCLUDED_STATUSES = ("unusable", "demolished", "unrealised")

ADDRESS_KEYS = ("postal_code", "house_number", "street_key")


def subscription_keys(subscription: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Match keys of each subscription: ``id, street_name, locality, house_number, postal_code``.

    The contact JSON is parsed once. ``keep`` names raw contact keys (such as ``city``) to
    carry along as ``raw_<key>`` for reports.
    """
    c = F.col("_contact")
    cols = [
        text_key(c.street).alias("street_name"),
        text_key(c.city).alias("locality"),
        house_key(c.streetNumber).alias("house_number"),
        zip_key(c.zip).alias("postal_code"),
    ]
    cols += [c.getField(k).alias(f"raw_{k}") for k in keep]
    return _emit_once(with_contact(subscription.select("id", "contact")), "id", cols)


def _emit_once(df: DataFrame, key: str, cols: list) -> DataFrame:
    """Select ``key`` and ``cols``, computed once per row and never copied into filters.

    Later filters and joins on the keys would otherwise be pushed below this projection
    with the key expressions (and the JSON parse beneath them) copied into each filter.
    Emitting the keys through a one-element ``inline`` keeps them computed once: filters
    on a generator's output stay above it.
    """
    return df.select(key, F.inline(F.array(F.struct(*cols))))


def usable_buildings(building: DataFrame, excluded: tuple[str, ...] = EXCLUDED_STATUSES) -> DataFrame:
    """Distinct ``egid`` with at least one row whose status is set and not excluded."""
    status = F.col("status")
    return building.where(status.isNotNull() & ~status.isin(*excluded)).select("egid").distinct()


def register_keys(
    entrance: DataFrame,
    building: DataFrame,
    street: DataFrame,
    excluded: tuple[str, ...] = EXCLUDED_STATUSES,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Match keys of every entrance of a usable building whose street exists.

    Columns: ``egaid, street_name, street_abbreviation, location, house_number, postal_code,
    is_official``, then ``raw_<column>`` for each entrance column named in ``carry``. A semi
    join to the usable buildings keeps repeated building rows from repeating entrances.
    """
    usable = usable_buildings(building, excluded)
    return (
        entrance.join(usable, "egid", "left_semi")
        .join(street.select("esid", "name", "abbreviation"), "esid")
        .select(
            "egaid",
            text_key("name").alias("street_name"),
            text_key("abbreviation").alias("street_abbreviation"),
            text_key("locality").alias("location"),
            house_key("house_number").alias("house_number"),
            postal_text("postal_code").alias("postal_code"),
            "is_official",
            *[F.col(c).alias(f"raw_{c}") for c in carry],
        )
    )


def register_address_keys(register: DataFrame) -> DataFrame:
    """One row per register entrance and distinct street key, NULL-keyed rows dropped."""
    street_keys = F.array_distinct(F.array_compact(F.array("street_name", "street_abbreviation")))
    raw = [c for c in register.columns if c.startswith("raw_")]
    return register.where(
        F.col("postal_code").isNotNull() & F.col("house_number").isNotNull()
    ).select(
        "egaid",
        "postal_code",
        "house_number",
        F.explode(street_keys).alias("street_key"),
        "location",
        "is_official",
        *raw,
    )


def _complete(keys: DataFrame) -> DataFrame:
    return keys.where(
        F.col("street_name").isNotNull()
        & F.col("house_number").isNotNull()
        & F.col("postal_code").isNotNull()
    )


def _salted(keys: DataFrame) -> DataFrame:
    """Add join keys ``_jp, _jh, _js`` that spread rows with a NULL key part.

    A row with a NULL part can match nothing. Its postal and house join keys become NULL,
    so it still matches nothing, and its street join key becomes a per-row value, so such
    rows hash across all partitions instead of piling into one.
    """
    complete = (
        F.col("street_name").isNotNull() & F.col("house_number").isNotNull() & F.col("postal_code").isNotNull()
    )
    salt = F.concat(F.lit("\u0000"), F.col("id").cast("string"))
    return keys.select(
        "*",
        F.when(complete, F.col("postal_code")).alias("_jp"),
        F.when(complete, F.col("house_number")).alias("_jh"),
        F.when(complete, F.col("street_name")).otherwise(salt).alias("_js"),
    )


def _address_join(keys: DataFrame, reg: DataFrame, how: str = "inner", salted: bool = False) -> DataFrame:
    """Join subscription keys (alias ``k``) to register keys (alias ``r``) on the address."""
    p, h, st = ("_jp", "_jh", "_js") if salted else ("postal_code", "house_number", "street_name")
    cond = [
        F.col(f"k.{p}") == F.col("r.postal_code"),
        F.col(f"k.{h}") == F.col("r.house_number"),
        F.col(f"k.{st}") == F.col("r.street_key"),
    ]
    return keys.alias("k").join(reg.alias("r"), cond, how)


def pending_subscriptions(subscription: DataFrame, link: DataFrame) -> DataFrame:
    """Match keys of subscriptions with no link row; a failed (NULL) link counts as a row."""
    linked = link.select(F.col("subscription_id").alias("id"))
    return subscription_keys(subscription.join(linked, "id", "left_anti"))


def match_relaxed(subscription: DataFrame, link: DataFrame, register: DataFrame) -> DataFrame:
    """Every ``subscription_id, egaid`` pair of a pending subscription meeting the address.

    The town is ignored. Subscription ids and entrance ids are unique and each entrance has
    each street key once, so the pairs come out distinct without a further shuffle.
    """
    keys = _complete(pending_subscriptions(subscription, link))
    reg = register_address_keys(register)
    return _address_join(keys, reg).select(F.col("k.id").alias("subscription_id"), F.col("r.egaid"))


def register_by_address(register: DataFrame) -> DataFrame:
    """One row per address key: entrance count, smallest and largest id, and its towns.

    ``towns`` holds one ``(lo, pattern)`` pair per distinct locality key at the address,
    ``lo`` being the smallest entrance id with that locality and ``pattern`` the finished
    ``LIKE`` pattern a typed town must meet. Its length is bounded by the
    number of distinct localities at one address, not by the number of entrances there.
    Both aggregations are partial, so a hot address shrinks map-side before any shuffle.

    The last grouping is by the address as one struct. Its output is therefore not already
    partitioned by the three key columns, and a join on them shuffles this small table once
    more. The join then reads both sides straight from a shuffle, the shape in which
    adaptive execution splits the partition of a hot address across tasks. A stream should
    store this table once and reuse it in every batch.
    """
    per_town = (
        register_address_keys(register)
        .groupBy(*ADDRESS_KEYS, "location")
        .agg(F.count("egaid").alias("n"), F.min("egaid").alias("lo"), F.max("egaid").alias("hi"))
    )
    return per_town.groupBy(F.struct(*ADDRESS_KEYS).alias("_address")).agg(
        F.sum("n").alias("n"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
        F.collect_list(F.struct("lo", like_contains_pattern(F.col("location")).alias("pattern"))).alias("towns"),
    ).select("_address.*", "n", "lo", "hi", "towns")


def _by_address(register: DataFrame) -> DataFrame:
    """``register`` if it already is a ``register_by_address`` table, else that table of it."""
    return register if "towns" in register.columns else register_by_address(register)


def address_candidates(keys: DataFrame, register: DataFrame) -> DataFrame:
    """Per subscription: relaxed candidate count, smallest and largest, and the strict match.

    Input is ``subscription_keys`` output (extra columns are carried) and either the register
    keys or their stored ``register_by_address`` table. Output adds
    ``candidates`` (distinct entrances meeting the address, 0 when none or not computable),
    ``min_egaid``, ``max_egaid`` and ``strict_egaid`` (smallest entrance whose locality key
    the typed town contains, or NULL).

    The register side has one row per address key, so the left join yields exactly one row
    per subscription and nothing is grouped after it. With no operator above the join that
    needs its partitioning, adaptive execution may split the partition of a hot address
    across tasks; the town test runs on the joined row's ``towns`` array.
    """
    summary = _by_address(register)
    carried = list(keys.columns)
    joined = _address_join(_salted(keys), summary, "left", salted=True)
    locality = F.col("k.locality")

    def town_ok(t: Column) -> Column:
        return F.coalesce(F.like(locality, t["pattern"]), F.lit(False))

    strict = F.array_min(F.transform(F.filter(F.col("r.towns"), town_ok), lambda t: t["lo"]))
    return joined.select(
        *[F.col(f"k.{c}").alias(c) for c in carried],
        F.coalesce(F.col("r.n"), F.lit(0)).cast("bigint").alias("candidates"),
        F.col("r.lo").alias("min_egaid"),
        F.col("r.hi").alias("max_egaid"),
        strict.alias("strict_egaid"),
    )


def match_strict(subscription: DataFrame, register: DataFrame) -> DataFrame:
    """One row per subscription: the lowest entrance meeting address and town, or NULL.

    State, official flag and the link table play no part.
    """
    cands = address_candidates(subscription_keys(subscription), register)
    return cands.select(F.col("id").alias("subscription_id"), F.col("strict_egaid").alias("egaid"))


def single_claim_entrances(subscription: DataFrame, link: DataFrame, register: DataFrame) -> DataFrame:
    """Entrances that occur in exactly one relaxed candidate pair.

    Pending subscriptions are first counted per address key, so the join emits one row per
    entrance and street key instead of one per pair. The counts are grouped by the address
    as a struct, so the join reads both sides straight from a shuffle and adaptive execution
    can split an address holding many entrances.
    """
    per_key = (
        _complete(pending_subscriptions(subscription, link))
        .groupBy(F.struct("postal_code", "house_number", F.col("street_name").alias("street_key")).alias("_address"))
        .agg(F.count("*").alias("subs"))
        .select("_address.*", "subs")
    )
    reg = register_address_keys(register)
    return (
        reg.join(per_key, list(ADDRESS_KEYS))
        .groupBy("egaid")
        .agg(F.sum("subs").alias("pairs"))
        .where(F.col("pairs") == 1)
        .select("egaid")
    )


def pending_without_official(subscription: DataFrame, link: DataFrame, register: DataFrame) -> DataFrame:
    """Pending subscriptions that no official entrance meets on the address; ``egaid`` NULL."""
    keys = _salted(pending_subscriptions(subscription, link))
    official = register_address_keys(register.where(F.col("is_official")))
    unmatched = _address_join(keys, official, "left_anti", salted=True)
    return unmatched.select(F.col("id").alias("subscription_id"), F.lit(None).cast("bigint").alias("egaid"))


def ambiguous_subscriptions(subscription: DataFrame, link: DataFrame, register: DataFrame) -> DataFrame:
    """Pending subscriptions with two or more relaxed candidates."""
    cands = address_candidates(_complete(pending_subscriptions(subscription, link)), register)
    return cands.where(F.col("candidates") >= 2).select(
        F.col("id").alias("subscription_id"), "candidates", "min_egaid", "max_egaid"
    )


def strict_relaxed_disagreements(subscription: DataFrame, register: DataFrame) -> DataFrame:
    """Subscriptions whose address meets the register but whose town does not."""
    cands = address_candidates(subscription_keys(subscription, keep=("city",)), register)
    return cands.where((F.col("candidates") > 0) & F.col("strict_egaid").isNull()).select(
        F.col("id").alias("subscription_id"),
        F.col("raw_city").alias("city"),
        "candidates",
        "min_egaid",
    )


def candidate_review(
    subscription: DataFrame, link: DataFrame, register: DataFrame, entrance: DataFrame | None = None
) -> DataFrame:
    """Relaxed candidate pairs with the typed town and the register locality side by side.

    The register locality comes from ``register.raw_locality`` when the register carries it
    (``register_keys(..., carry=("locality",))``), otherwise from ``entrance``. A
    subscription's candidate count is the number of register rows at its address key, so it
    is counted on the register side: a partial count per address struct, joined back to the
    register rows on that struct. That join streams the rows of a crowded address instead of
    buffering them as a window would. The pair join then sits directly on two shuffles and
    adaptive execution can split a hot address.
    """
    keys = _complete(
        subscription_keys(subscription.join(
            link.select(F.col("subscription_id").alias("id")), "id", "left_anti"
        ), keep=("city",))
    )
    reg = register_address_keys(register).withColumn("_address", F.struct(*ADDRESS_KEYS))
    counts = reg.groupBy("_address").agg(F.count("*").alias("_candidates"))
    reg = reg.join(counts, "_address").drop("_address")
    pairs = _address_join(keys, reg)
    carried = "raw_locality" in register.columns
    out = pairs.select(
        F.col("k.id").alias("subscription_id"),
        F.col("r.egaid").alias("egaid"),
        F.col("k.raw_city").alias("city"),
        (F.col("r.raw_locality") if carried else F.lit(None).cast("string")).alias("locality"),
        F.col("r.is_official").alias("is_official"),
        F.coalesce(F.like(F.col("k.locality"), like_contains_pattern(F.col("r.location"))), F.lit(False)).alias(
            "city_matches"
        ),
        F.col("r._candidates").alias("candidates"),
    )
    if carried:
        return out
    if entrance is None:
        raise ValueError("pass entrance, or a register that carries the raw locality")
    raw = entrance.select(F.col("egaid").alias("_e_egaid"), F.col("locality").alias("_locality"))
    return out.join(raw, out.egaid == raw._e_egaid).select(
        "subscription_id", "egaid", "city", F.col("_locality").alias("locality"), "is_official",
        "city_matches", "candidates",
    )


def unmatched_by_reason(subscription: DataFrame, link: DataFrame, register: DataFrame) -> DataFrame:
    """Why each running subscription without a usable link has none.

    The first reason that applies: ``no_contact``, ``malformed_contact``, ``missing_field``
    (street, number or postal code absent or null), ``no_candidate``, ``city_mismatch``
    (candidates exist but the strict match finds none) or ``matchable``.
    """
    running = subscription.where(F.col("state") == "RUNNING")
    linked = link.select(F.col("subscription_id").alias("id"), F.col("egaid").alias("_link_egaid"))
    unresolved = running.join(linked, "id", "left").where(F.col("_link_egaid").isNull())
    c = F.col("_contact")
    keyed = _emit_once(with_contact(unresolved.select("id", "contact")), "id", [
        F.col("contact").isNull().alias("_no_contact"),
        (F.col("contact").isNotNull() & c.isNull()).alias("_malformed"),
        (c.street.isNull() | c.streetNumber.isNull() | c.zip.isNull()).alias("_missing"),
        text_key(c.street).alias("street_name"),
        text_key(c.city).alias("locality"),
        house_key(c.streetNumber).alias("house_number"),
        zip_key(c.zip).alias("postal_code"),
    ])
    cands = address_candidates(keyed, register)
    reason = (
        F.when(F.col("_no_contact"), "no_contact")
        .when(F.col("_malformed"), "malformed_contact")
        .when(F.col("_missing"), "missing_field")
        .when(F.col("candidates") == 0, "no_candidate")
        .when(F.col("strict_egaid").isNull(), "city_mismatch")
        .otherwise("matchable")
    )
    return cands.select(F.col("id").alias("subscription_id"), reason.alias("reason"), "candidates")


def street_key_collisions(register: DataFrame) -> DataFrame:
    """Postal codes where one street key belongs to two or more streets.

    Such a key cannot tell the streets apart, so every typed address on it can meet
    entrances of several streets. ``register`` must carry the street id
    (``register_keys(..., carry=("esid",))``). Output: ``postal_code, street_key, streets,
    entrances, min_esid, max_esid``. Counting per street first keeps both steps partial
    aggregations.
    """
    per_street = (
        register_address_keys(register)
        .groupBy("postal_code", "street_key", F.col("raw_esid").alias("esid"))
        .agg(F.count("*").alias("_entrances"))
    )
    return (
        per_street.groupBy("postal_code", "street_key")
        .agg(
            F.count("*").alias("streets"),
            F.sum("_entrances").alias("entrances"),
            F.min("esid").alias("min_esid"),
            F.max("esid").alias("max_esid"),
        )
        .where(F.col("streets") >= 2)
    )


def locality_pattern_hazards(register: DataFrame) -> DataFrame:
    """Register entrances whose locality key makes the strict town test lenient.

    A key that is empty or holds only ``%`` matches any typed town, ``_`` and ``%`` act as wildcards and a backslash
    escapes the next character. ``register`` must carry the raw locality
    (``register_keys(..., carry=("locality",))``). Output: ``egaid, locality, location,
    matches_any_town, has_wildcard, has_backslash``.
    """
    loc = F.col("location")
    any_town = F.replace(loc, F.lit("%"), F.lit("")) == ""
    wildcard = F.instr(loc, "_") + F.instr(loc, "%") > 0
    backslash = F.instr(loc, "\\") > 0
    return register.where(any_town | wildcard | backslash).select(
        "egaid",
        F.col("raw_locality").alias("locality"),
        "location",
        any_town.alias("matches_any_town"),
        wildcard.alias("has_wildcard"),
        backslash.alias("has_backslash"),
    )


# Whitespace ignored when house numbers are compared loosely: the ASCII set, as in text keys.
HOUSE_SPACE = " \t\n\u000b\f\r"


def house_number_near_misses(subscription: DataFrame, link: DataFrame, register: DataFrame) -> DataFrame:
    """Pending subscriptions without a candidate that would meet entrances on a looser number.

    The house key keeps inner spaces, so a typed ``12 a`` never meets a register ``12a``.
    For each pending subscription with complete keys and no relaxed candidate, this lists
    the entrances it would meet if house numbers were compared with all whitespace removed:
    ``subscription_id, egaid, typed_number, register_number`` (raw texts, for a person to
    confirm). Such pairs always differ on the exact house key, or the subscription would have
    a candidate. ``register`` must carry the raw number (``register_keys(...,
    carry=("house_number",))``). The candidate count comes from ``address_candidates``, one
    row per subscription, and the loose join reads both sides straight from a shuffle.
    """
    linked = link.select(F.col("subscription_id").alias("id"))
    keys = _complete(subscription_keys(subscription.join(linked, "id", "left_anti"), keep=("streetNumber",)))
    lonely = address_candidates(keys, register).where(F.col("candidates") == 0)
    lonely = lonely.select("id", "postal_code", "street_name", "raw_streetNumber",
                           F.translate("house_number", HOUSE_SPACE, "").alias("loose_house"))
    reg = register_address_keys(register).select(
        "egaid", "postal_code", "street_key", "raw_house_number",
        F.translate("house_number", HOUSE_SPACE, "").alias("loose_house"),
    )
    cond = [
        F.col("k.postal_code") == F.col("r.postal_code"),
        F.col("k.loose_house") == F.col("r.loose_house"),
        F.col("k.street_name") == F.col("r.street_key"),
    ]
    return lonely.alias("k").join(reg.alias("r"), cond).select(
        F.col("k.id").alias("subscription_id"),
        F.col("r.egaid").alias("egaid"),
        F.col("k.raw_streetNumber").alias("typed_number"),
        F.col("r.raw_house_number").alias("register_number"),
    )
