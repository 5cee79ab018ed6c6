"""Fuzzy matching on name and address to find duplicate customers with no shared contact.

Case, accents, punctuation, "last, first" order, common abbreviations and unit numbers are
normalized first. Two records are candidates if their name and street differ by at most one edit
(insertion, deletion, substitution or transposition) and their house numbers are equal, or if name
and street are equal and one has no number. A candidate pair is accepted if the length-normalized
name and street similarities both meet the threshold and the other address numbers do not conflict.

Blocking avoids an all-pairs comparison. Identical spellings are grouped, and similar ones are
blocked by their deletion neighbourhoods (Bocek, Hunt and Stiller, "Fast similarity search in large
dictionaries", 2007). A record is paired with only one member of a group, so cost and output size
grow linearly even if one name appears in a third of all records. The spellings in a block are
compared with one representative, the hub. Those that do not match the hub are compared with all
other spellings in the block that have compatible address numbers.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.customers.identities import shared_contacts
from lakeload.operators.ranking import greatest_per_key
from lakeload.runtime.scratch import store

MIN_SIMILARITY = 0.75

# Accented Latin letters and their ASCII equivalents.
_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
_UNACCENTED = "aaaaaaceeeeiiiinoooooouuuuyy"
# Unit designators, which are not part of the street name.
_UNIT_WORDS = "apartment|apt|block|building|door|flat|floor|gate|room|suite|unit"
# Common street abbreviations and their expansions.
_ABBREVIATIONS = {
    "ave": "avenue",
    "blvd": "boulevard",
    "ct": "court",
    "dr": "drive",
    "ln": "lane",
    "pl": "place",
    "rd": "road",
    "sq": "square",
    "st": "street",
}


def find_similar_customers(records: DataFrame) -> DataFrame:
    """Return likely duplicates as pairs of a ``customer_id`` and a lower id, ``duplicate_of``.

    Each pair includes the matched names and addresses, with similarity scores from 0 to 1. Pairs
    that share an email or a phone are handled by :mod:`lakeload.customers.identities`. A record
    needs an id, a name and an address, which may be in any format.
    """
    records = store(
        records.select("customer_id", "customer_name", "address", "email", "phone")
    )
    profiles = store(_build_profiles(records))
    contacts = store(_get_contact_linked_ids(records))
    # Keep enough members per group that at least one shares no contact with any given customer.
    max_members = (contacts.agg(F.max(F.size("contacts"))).first()[0] or 1) + 1
    row_num = F.row_number().over(Window.partitionBy("group").orderBy("customer_id"))
    representatives = store(
        profiles.withColumn("place", row_num)
        .filter(F.col("place") <= max_members)
        .groupBy("group")
        .agg(
            F.first("spelling").alias("spelling"),
            F.sort_array(F.collect_list("record")),
        )
        .toDF("group", "spelling", "firsts")
    )

    def is_eligible_match(other: Column) -> Column:
        linked_ids = F.coalesce("contacts", F.array("customer_id"))
        can_pair = (F.col("group") != F.col("hub")) | (
            other.customer_id < F.col("customer_id")
        )
        return can_pair & ~F.array_contains(linked_ids, other.customer_id)

    matched = (
        profiles.drop("spelling")
        .join(store(_link_similar_groups(representatives)), "group")
        .join(representatives.select(F.col("group").alias("hub"), "firsts"), "hub")
        .join(contacts, "customer_id", "left")
        .withColumn("partner", F.get(F.filter("firsts", is_eligible_match), 0))
        .filter(F.isnotnull("partner"))
    )
    duplicate = F.greatest("record", "partner")
    original = F.least("record", "partner")
    score_cols = ["name_similarity", "address_similarity"]
    pairs = matched.select(
        duplicate.customer_id.alias("customer_id"),
        original.customer_id.alias("duplicate_of"),
        duplicate.customer_name.alias("customer_name"),
        original.customer_name.alias("other_name"),
        duplicate.address.alias("address"),
        original.address.alias("other_address"),
        *score_cols,
    )
    return greatest_per_key(pairs, ["customer_id", "duplicate_of"], score_cols)


def _build_profiles(records: DataFrame) -> DataFrame:
    """Return one ``record`` per customer and normalized ``spelling`` (name, street and numbers).

    Each address segment with both digits and letters is a candidate street. If there is none, the
    whole address is used.
    """
    address = F.col("plain")
    parts = F.split(address, r'[,;"\r\n]')
    numbered_parts = F.filter(
        parts, lambda part: part.rlike(r"\d") & part.rlike(r"\p{L}")
    )
    streets = F.when(F.size(numbered_parts) > 0, numbered_parts).otherwise(
        F.array(address)
    )
    spelling = F.struct(
        "name",
        F.regexp_replace("part", r"\P{L}+", "").alias("street"),
        F.regexp_replace("part", r"\D+", "").alias("number"),
        F.array_distinct(F.regexp_extract_all(address, F.lit(r"\d+"), 0)).alias(
            "numbers"
        ),
    )
    return (
        records.dropna(subset="customer_id")
        .filter(F.col("address").rlike(r"[\p{L}\d]"))
        .withColumn("name", _normalize_name(F.col("customer_name")))
        .filter(F.col("name") != "")
        .withColumn("plain", _normalize_address(F.col("address")))
        .withColumn("part", F.explode(streets))
        .groupBy("customer_id", spelling.alias("spelling"))
        .agg(F.min(F.struct("customer_id", "customer_name", "address")).alias("record"))
        .withColumn("group", F.unhex(F.md5(F.to_json("spelling"))))
    )


def _get_contact_linked_ids(records: DataFrame) -> DataFrame:
    """For each customer with shared contacts, return all ids that use them, including its own."""
    exploded = shared_contacts(records).select(
        F.explode("ids").alias("customer_id"), "ids"
    )
    linked_ids = F.array_distinct(F.flatten(F.collect_set("ids")))
    return exploded.groupBy("customer_id").agg(linked_ids.alias("contacts"))


def _link_similar_groups(groups: DataFrame) -> DataFrame:
    """Return enough (``group``, ``hub``) edges to connect all similar groups, plus self-edges."""
    name_street = F.concat_ws("|", "spelling.name", "spelling.street")
    variant_keys = F.transform(
        _deletion_variants(name_street), lambda x: F.xxhash64("spelling.number", x)
    )
    blocking_keys = F.array_append(
        variant_keys, F.xxhash64(F.lit("any number"), name_street)
    )
    blocks = store(
        groups.select("group", F.explode(F.array_distinct(blocking_keys)).alias("key"))
    )
    hubs = blocks.groupBy("key").agg(
        F.min("group").alias("hub"), F.count("*").alias("members")
    )
    edges = store(blocks.join(store(hubs.filter("members > 1")), "key").drop("members"))
    spellings = groups.select("group", "spelling")
    pair_cols = ["group", "hub"]
    matched = store(
        _filter_similar_pairs(
            edges.select(pair_cols).union(groups["group", "group"]), spellings
        )
    )
    unresolved_keys = store(
        edges.join(matched, pair_cols, "left_anti").select("key").distinct()
    )
    members = (
        edges.join(unresolved_keys, "key")
        .join(matched, pair_cols, "left")
        .join(spellings, "group")
        .select(
            "key",
            "group",
            "spelling.numbers",
            F.isnull("name_similarity").alias("rejected"),
        )
    )
    return matched.union(
        _filter_similar_pairs(
            _generate_pairs_by_address_number(store(members)), spellings
        )
    ).distinct()


def _generate_pairs_by_address_number(members: DataFrame) -> DataFrame:
    """Generate pairs within a block that have a ``rejected`` member and possibly compatible numbers.

    Numbers are compatible only if one set contains the other, so the smaller set's rarest number
    can serve as a join key. The member with fewer numbers is the ``hub``. An empty-string sentinel
    is added to every set so that members without numbers still join to the rest.
    """
    exploded = members.withColumn("number", F.explode(F.array_append("numbers", "")))
    exploded = store(
        exploded.withColumn("rank", F.struct(F.size("numbers").alias("size"), "group"))
    )
    number_counts = store(exploded.groupBy("key", "number").count())
    rarest_numbers = (
        exploded.join(number_counts, ["key", "number"])
        .groupBy("key", "rank", "rejected")
        .agg(F.min_by("number", "count"))
        .toDF("key", "hub_rank", "hub_rejected", "number")
    )
    return (
        exploded.join(store(rarest_numbers), ["key", "number"])
        .filter("(rejected OR hub_rejected) AND hub_rank < rank")
        .select("group", F.col("hub_rank.group").alias("hub"))
    )


def _filter_similar_pairs(pairs: DataFrame, spellings: DataFrame) -> DataFrame:
    """Score (``group``, ``hub``) pairs and keep the similar ones with no conflicting numbers."""
    left, right = F.col("spelling"), F.col("other")
    has_number_conflict = (F.size(F.array_except(left.numbers, right.numbers)) > 0) & (
        F.size(F.array_except(right.numbers, left.numbers)) > 0
    )
    return (
        pairs.distinct()
        .join(spellings, "group")
        .join(spellings.toDF("hub", "other"), "hub")
        .filter(~has_number_conflict)
        .select(
            "group",
            "hub",
            _edit_similarity(left["name"], right["name"]).alias("name_similarity"),
            _edit_similarity(left.street, right.street).alias("address_similarity"),
        )
        .filter(F.least("name_similarity", "address_similarity") >= MIN_SIMILARITY)
    )


def _deletion_variants(text: Column) -> Column:
    """Return every single-character deletion of ``text``, plus ``text`` itself."""
    positions = F.sequence(F.lit(1), F.length(text) + 1)
    return F.transform(positions, lambda pos: F.overlay(text, F.lit(""), pos, 1))


def _edit_similarity(left: Column, right: Column) -> Column:
    """Return ``1 - edit distance / length``, using the length of the longer string."""
    max_length = F.greatest(F.length(left), F.length(right))
    is_single_edit = F.arrays_overlap(
        _deletion_variants(left), _deletion_variants(right)
    )
    distance = F.when(is_single_edit, 1).otherwise(F.levenshtein(left, right))
    return F.when(left == right, 1.0).otherwise(1 - distance / max_length)


def _fold_case_and_accents(text: Column) -> Column:
    return F.translate(
        F.regexp_replace(F.lower(text), r"\p{M}+", ""), _ACCENTED, _UNACCENTED
    )


def _normalize_name(name: Column) -> Column:
    """Normalize a name to letters only, with the given name first and quoted nicknames removed."""
    reordered = F.regexp_replace(
        _fold_case_and_accents(name), r"(?s)\A([^,]*+),(.*)", "$2 $1"
    )
    return F.regexp_replace(reordered, r'"[^"]*+"|\P{L}', "")


def _normalize_address(address: Column) -> Column:
    """Strip unit numbers, join a standalone house number to its street and expand abbreviations."""
    folded = _fold_case_and_accents(address)
    normalized = F.regexp_replace(folded, rf"\b(?:{_UNIT_WORDS})\b[ .#]*+\d\w*+", "")
    normalized = F.when(normalized.rlike(r"[\p{L}\d]"), normalized).otherwise(folded)
    normalized = F.regexp_replace(
        normalized, r"\A(\s*+\d++\s*+),|,(?=\s*+\d++\p{L}?\s*+(?:,|\z))", "$1 "
    )
    for abbreviation, expansion in _ABBREVIATIONS.items():
        normalized = F.regexp_replace(normalized, rf"\b{abbreviation}\b", expansion)
    return normalized
