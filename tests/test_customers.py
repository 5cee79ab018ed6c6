"""Tests for curated customer data. All names, addresses and contact details are synthetic."""

import hashlib
import random
from datetime import date, datetime
from decimal import Decimal
from itertools import combinations

import pytest

from lakeload.customers import activity, masking, orders, records
from lakeload.customers.identities import link_identities, shared_contacts
from lakeload.customers.matching import find_similar_customers
from lakeload.customers.validity import build_customer_history
from lakeload.runtime.frames import create_local_df
from lakeload.schemas import CUSTOMER, CUSTOMER_CHANGE, ORDER_TYPES, RAW_ORDER
from tests.support import (
    to_multiset,
    make_df,
    find_connected_components,
    physical_plan,
    values,
)


@pytest.fixture
def customers(spark):
    """Return a factory that builds a customer DataFrame from column names and row values."""

    def make_customers(columns, rows):
        schema = {**CUSTOMER, "source_system": "string"}
        return make_df(
            spark,
            schema,
            [dict(zip(["customer_id", *columns.split()], row)) for row in rows],
        )

    return make_customers


def at(hour):
    return datetime(2026, 2, 1, hour)


class TestRecords:
    def test_selects_golden_record_by_completeness_then_source_then_values(
        self, customers
    ):
        rows = [
            (1, "a", "x", "csv"),
            (1, "z", "  ", "parquet"),
            (2, "z", None, "csv"),
            (2, None, "a", "json"),
            (3, " b ", None, "csv"),
            (3, None, "z", "csv"),
            (None, "a", "a", "csv"),
        ]
        golden_df = records.select_golden_records(
            customers("city state source_system", rows)
        )
        assert to_multiset(
            golden_df["customer_id", "city", "state", "source_system", "record_count"]
        ) == to_multiset(
            [
                (1, "a", "x", "csv", 2),
                (2, None, "a", "json", 2),
                (3, "b", None, "csv", 2),
            ]
        )

    def test_conflicts_ignore_nulls_whitespace_and_duplicates(self, customers):
        rows = [
            (1, "a", "x", "csv"),
            (1, " a", "X", "csv"),
            (1, "", None, "json"),
            (2, "b", "y", "json"),
        ]
        assert to_multiset(
            records.find_source_conflicts(customers("city state source_system", rows))
        ) == to_multiset([(1, 2, 1, 0, ["state"]), (2, 0, 1, 0, [])])


class TestOrders:
    def test_enrichment_does_not_duplicate_or_drop_orders(self, spark, customers):
        orders_df = create_local_df(
            spark, [(1,), (1,), (2,), (3,), (None,)], "customer_id bigint"
        )
        customers_df = customers(
            "customer_name city", [(1, "a", "z"), (1, "b", None), (2,), (None, "c")]
        )
        assert to_multiset(
            orders.enrich_orders(orders_df, customers_df).drop("country")
        ) == {
            (1, "b", None, True): 2,
            (2, None, None, True): 1,
            (3, None, None, False): 1,
            (None, None, None, False): 1,
        }

    def test_totals_attribute_updated_order_to_latest_customer_only(self, spark):
        rows = [
            (1, 7, at(1), 5),
            (1, 8, at(2), 6),
            (2, 8, None, -2),
            (2, 8, None, -2),
            (None, 8, at(1), 9),
        ]
        columns = ("order_id", "customer_id", "updated_at", "amount")
        orders_df = make_df(
            spark,
            {**RAW_ORDER, **ORDER_TYPES},
            [dict(zip(columns, row)) for row in rows],
        )
        assert to_multiset(orders.compute_order_totals(orders_df)) == to_multiset(
            [(8, 2, 4, None, None)]
        )


def test_hashes_normalized_email_and_masks_phone(customers):
    rows = [
        (1, " A@É.example ", "+1\n😀2345"),
        (2, "  ", "1234"),
        (3, None, ""),
        (4, None, None),
    ]
    masked_df = masking.mask_phone(masking.hash_email(customers("email phone", rows)))
    digest = hashlib.sha256("a@É.example".encode()).hexdigest()
    assert to_multiset(masked_df["email_hash", "phone_masked"]) == to_multiset(
        [(digest, "****2345"), (None, "1234"), (None, ""), (None, None)]
    )


def test_history_ignores_duplicate_changes_and_noop_updates(spark):
    columns = (
        "change_id",
        "change_type",
        "customer_id",
        "city",
        "changed_at",
        "landed_at",
    )
    changes = [
        (1, "insert", 1, "a", at(1), at(9)),
        (1, "update", 1, "resent", at(8), at(10)),
        (2, "update", 1, "a", at(2), at(9)),
        (3, "update", 1, "b", at(3), at(9)),
        (4, "delete", 1, None, at(3), at(9)),
        (5, "update", 1, "b", at(5), at(9)),
        (6, "insert", None, "c", at(1), at(9)),
    ]
    history_df = build_customer_history(
        make_df(spark, CUSTOMER_CHANGE, [dict(zip(columns, row)) for row in changes])
    )
    assert to_multiset(
        history_df["change_id", "city", "valid_from", "valid_to", "is_current"]
    ) == to_multiset(
        [
            (1, "a", at(1), at(3), False),
            (3, "b", at(3), at(3), False),
            (5, "b", at(5), None, True),
        ]
    )


class TestIdentities:
    def test_links_transitively_and_ignores_placeholder_and_invalid_contacts(
        self, customers
    ):
        transitive_rows = [
            (3, "A@example.com "),
            (2, "a@example.com", "555-0100"),
            (1, "x", "(555) 01 00"),
        ]
        invalid_rows = [(4, "x", "123456"), (5, "x", "123456"), (None, "a@example.com")]
        at_limit = [(key, "family@example.com") for key in range(10, 20)]
        over_limit = [(key, "none@example.com") for key in range(20, 31)]
        linked_df = link_identities(
            customers(
                "email phone",
                transitive_rows + invalid_rows + at_limit * 2 + over_limit,
            )
        )
        assert {row[0]: row[1:] for row in linked_df.collect()} == {
            **dict.fromkeys([1, 2, 3], (1, 3)),
            **dict.fromkeys(range(10, 20), (10, 10)),
            **{key: (key, 1) for key in (4, 5, *range(20, 31))},
        }

    def test_limits_rows_per_contact_before_shuffle(self, customers):
        plan = physical_plan(
            shared_contacts(customers("email", [(1, "a@example.com")]))
        )
        assert "row_number(), 11, Partial" in plan


class TestMatching:
    def pairs(self, customers, rows):
        matches_df = find_similar_customers(
            customers("customer_name address email", rows)
        )
        return sorted(to_multiset(matches_df["duplicate_of", "customer_id"]).elements())

    def test_spelling_variants_match_and_different_people_do_not(self, customers):
        variants = [
            ("  MARA Tolvik\xa0", "12 Fenner Road, Flat 3"),
            ("Tolvik, Mara", "Flat 9, 12 Fenner Road"),
            ('Måra "Jr" Tølvik', '12 Fenner Road "Old Mill"\nBack door'),
            ("Mara Tolvk", "12 Fenner Road"),
            ("Mara Tolvik", "12 Fenenr Road"),
            ("Mara Tolvik", "note: " + "far " * 2000 + "; 12 Fenner Road"),
        ]
        non_matches = [
            ("Mara Tolvik", "13 Fenner Road"),
            ("Jon Tolvik", "12 Fenner Road"),
            ("Mara Tolvik", "12 Harbour Lane, Flat 3"),
            *[(None, "12 Fenner Road"), ("", "12 Fenner Road"), ("Mara Tolvik", None)]
            * 2,
        ]
        people = [("Mara Tolvik", "12 Fenner Road"), *variants, *non_matches]
        pairs = self.pairs(
            customers, [(key, *person) for key, person in enumerate(people)]
        )
        assert find_connected_components(pairs) == [list(range(len(variants) + 1))]

    def test_short_names_match_only_when_equal(self, customers):
        rows = [
            (key, name, "3 Mill Way")
            for key, name in enumerate(["李 明", "李明", "李 月"])
        ]
        assert self.pairs(customers, rows) == [(0, 1)]

    @pytest.mark.parametrize("name", ["Mara Tolvik", "王小明"])
    def test_matches_across_address_formats(self, customers, name):
        matches = [
            ("12 Harbour Road", "12 Harbor Road"),
            ("Calle Mayor, 12", "Calle Mayor 12"),
            ("Rose Cottage, Mill Lane", "Rose Cottage, Mill Lane"),
            ("9 Elm Street", "9 Elm St."),
            ("4 Weir Close", "Weir Close"),
            ("Flat 3", "flat 3"),
        ]
        non_matches = [
            ("5 North Road, Building 2", "880 Quay Street, Building 2"),
            ("6 Oak Way, 10115 Berlin", "77 Birch Row, 10115 Berlin"),
        ]
        rows = [
            (key, name, address)
            for key, address in enumerate(sum(matches + non_matches, ()))
        ]
        assert self.pairs(customers, rows) == [
            (2 * n, 2 * n + 1) for n in range(len(matches))
        ]

    def test_finds_match_among_customers_with_same_name_and_street(self, customers):
        addresses = ["5 Elm Street", "5 Elm Street, 10001"]
        addresses += [f"{number} Elm Street" for number in range(7, 40)]
        rows = [(key, "Mara Tolvik", address) for key, address in enumerate(addresses)]
        assert self.pairs(customers, rows) == [(0, 1)]

    def test_partial_address_matches_both_conflicting_addresses(self, customers):
        addresses = ["5 Elm Street", "5 Elm Street, 10001", "5 Elm Street, 10002"]
        people = [
            (letter * 6, address) for letter in "abcdefgh" for address in addresses
        ]
        pairs = self.pairs(
            customers, [(key, *person) for key, person in enumerate(people)]
        )
        assert pairs == [
            (key, key + offset) for key in range(0, 24, 3) for offset in (1, 2)
        ]

    def test_transitive_contact_link_does_not_exclude_pair(self, customers):
        emails = [(11, "a@example.com"), (11, "b@example.com"), (12, "a@example.com")]
        emails.append((13, "b@example.com"))
        rows = [(key, "Ivo Brandel", "1 Quay Row", email) for key, email in emails]
        assert self.pairs(customers, rows) == [(12, 13)]

    def test_recall_and_precision_on_synthetic_duplicates(self, customers):
        rng = random.Random(3)
        words = ["".join(rng.choices("abdeiklmnorstu", k=6)).title() for _ in range(12)]

        def add_typo(text):
            pos = rng.randrange(len(text) - 1)
            return text[:pos] + rng.choice(["", "x", text[pos] * 2]) + text[pos + 1 :]

        people = {(*rng.choices(words, k=3), rng.randint(1, 60)) for _ in range(600)}
        rows = []
        for key, (first_name, last_name, street, number) in enumerate(sorted(people)):
            variants = [
                (
                    f"{add_typo(first_name)} {last_name}",
                    f"{number} {street} Rd, Flat 2",
                ),
                (
                    f"{last_name.upper()}, {first_name}",
                    f"{add_typo(street)} Road, {number}",
                ),
            ]
            rows.append((key, f"{first_name} {last_name}", f"{number} {street} Road"))
            rows += [(1000 + key, *variants[key % 2])] * (key < 200)
        actual = set(self.pairs(customers, rows))
        expected = {(n, 1000 + n) for n in range(200)}
        assert len(actual & expected) >= 0.98 * max(len(actual), len(expected))

    def test_shared_contact_excludes_pair_unless_placeholder(self, customers):
        linked_rows = [
            (key, "Ivo Brandel", "1 Quay Row", "ivo@example.com") for key in (1, 2)
        ]
        placeholder_rows = [
            (key, "Sena Orlund", "2 Quay Row", "none@example.com")
            for key in range(10, 40)
        ]
        assert self.pairs(customers, linked_rows + placeholder_rows) == [
            (10, key) for key in range(11, 40)
        ]

    def test_clusters_match_brute_force_comparison(self, customers):
        rng = random.Random(2)
        names = ["".join(rng.choices("abcd", k=rng.choice([6, 7]))) for _ in range(120)]

        def get_deletion_variants(name):
            return {name, *(name[:pos] + name[pos + 1 :] for pos in range(len(name)))}

        expected = [
            (i, j)
            for i, j in combinations(range(len(names)), 2)
            if get_deletion_variants(names[i]) & get_deletion_variants(names[j])
        ]
        actual = self.pairs(
            customers, [(key, name, "1 Long Way") for key, name in enumerate(names)]
        )
        assert set(actual) <= set(expected)
        assert (
            find_connected_components(actual)
            == find_connected_components(expected)
            != []
        )


class TestActivity:
    def scores(self, tmp_path, training_df, scoring_df):
        activity.train_activity_model(training_df, str(tmp_path / "model"))
        return activity.score_activity(scoring_df, str(tmp_path / "model"))

    def test_imputes_missing_flags_from_model_predictions(self, tmp_path, customers):
        training_df = customers(
            "amount is_active", [(n, n * 10, n > 20) for n in range(1, 41)]
        )
        scoring_df = customers(
            "amount is_active", [(1, 5), (2, 5000), (3, 5000, False)]
        )
        imputed_df = activity.fill_missing_flags(
            self.scores(tmp_path, training_df, scoring_df)
        )
        assert to_multiset(
            imputed_df["customer_id", "is_active", "is_estimated"]
        ) == to_multiset([(1, False, True), (2, True, True), (3, False, False)])

    @pytest.mark.parametrize("flag", [True, False, None])
    def test_extreme_inputs_and_constant_labels_yield_valid_probabilities(
        self, tmp_path, customers, flag
    ):
        rows = [
            (1, flag),
            (2, flag, Decimal("-9999999999999999.99"), date(1, 1, 1), ""),
            (3, flag, 0, date.max),
        ]
        df = customers("is_active amount registration_date country", rows)
        assert all(
            0 <= score <= 1
            for score in values(self.scores(tmp_path, df, df), "p_active")
        )
