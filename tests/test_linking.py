"""Check connected components, name similarity and transaction matching against brute force."""

import random
from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from hearthledger import Books
from hearthledger.functions.text import trigrams
from hearthledger.operators import accounts, matching, merchants
from hearthledger.operators.accounts import account_lineage
from hearthledger.operators.components import connected_components
from hearthledger.plans import catalogue
from tests.support import (
    assert_same_rows,
    run_sql_query,
    make_ledger,
    with_row_seq,
    make_default_rules,
    collect_rows,
    txn,
    write_tables,
)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(600), 600)
    edges = list(zip(chain, chain[1:])) + [(1500, leaf) for leaf in range(1000, 2000)]
    edges += [tuple(rng.sample(range(3000, 3400), 2)) for _ in range(200)]
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    result = connected_components(spark.createDataFrame(edges, "one int, other int"))
    assert sorted(collect_rows(result)) == sorted(
        (node, min(component)) for node, component in components.items()
    )


def test_statement_stem_links_at_most_twenty_merchants(spark):
    rows = [
        txn(None, -1, f"A{n:02}", original_statement=f" CHAIN #{n}") for n in range(20)
    ]
    rows += [
        txn(None, -1, f"B{n:02}", original_statement=f"PAY SERVICE {n}")
        for n in range(21)
    ]
    groups = merchants.group_merchant_aliases(
        make_ledger(spark, *rows, txn(None, -1, "A07"))
    )
    assert set(collect_rows(groups, "canonical", "group_size")) == {("A07", 20)} | {
        (f"B{n:02}", 1) for n in range(21)
    }


def test_similar_names_match_brute_force_jaccard(spark):
    rng = random.Random(2)
    names = {"", "ab", "a b c", "ABC", "aaaa", "😀😀😀", "😀😀😀😀", "😀a", "😁a"}
    for _ in range(80):
        name = "".join(rng.choices("abcd😀é\n", k=rng.randint(3, 40)))
        for _ in range(6):
            pos = rng.randrange(len(name) + 1)
            name = (
                name[:pos]
                + rng.choice(["", " ", "A", "b"])
                + name[pos + rng.randrange(2) :]
            )
            names.add(name)
    long_name = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=20_000))
    names |= {long_name[:length] for length in (*range(70, 135, 2), 19_000, 20_000)}

    def extract_trigrams(name):
        normalised = name.lower().replace(" ", "")
        return {normalised[i : i + 3] for i in range(len(normalised) - 2)}

    trigram_sets = {
        name: extract_trigrams(name) for name in sorted(names) if extract_trigrams(name)
    }
    scored_pairs = [
        (
            a,
            b,
            len(trigram_sets[a] & trigram_sets[b])
            / len(trigram_sets[a] | trigram_sets[b]),
        )
        for a, b in combinations(trigram_sets, 2)
    ]
    ledger = make_ledger(
        spark, *(txn(None, None, name) for name in [*names, None, "ABC"])
    )
    expected = [pair for pair in scored_pairs if pair[2] >= 0.8]
    assert any(pair[2] == 0.8 for pair in expected)
    assert_same_rows(collect_rows(merchants.find_similar_names(ledger)), expected)


def test_candidates_per_name_stay_bounded_with_common_words(spark):
    def compute_candidates_per_name(num_names):
        name = F.expr("concat(left(md5(string(id)), 8), ' Market Online')")
        trigram_sets = (
            spark.range(num_names).select("id", trigrams(name)).toDF("shape", "grams")
        )
        by_signature = merchants._build_signatures(
            trigram_sets, Fraction(4, 5)
        ).groupBy("signature")
        pair_counts = by_signature.agg(
            (F.count_if("is_host") * (F.count("*") - 1)).alias("pairs")
        )
        return pair_counts.select(F.sum("pairs")).first()[0] / num_names

    assert compute_candidates_per_name(8000) < min(
        4 * compute_candidates_per_name(1000), 12
    )


def test_lineages_with_duplicate_accounts_match_all_pairs_sql(spark, tmp_path):
    rng = random.Random(6)
    rows = []
    for household in range(60):
        histories = [rng.sample(range(1, 9), rng.randint(2, 5)) for _ in range(3)]
        for account in "ABCDEFG":
            shared_txns = [(day, "Shop") for day in rng.choice(histories)]
            unique_txns = [
                (rng.randint(1, 9), f"{account}{n}")
                for n in range(rng.choice([0, 9, 30, 30]))
            ]
            rows += [
                txn(
                    f"2026-01-0{day}",
                    -1,
                    merchant,
                    account=account,
                    household_id=household,
                    original_statement="",
                )
                for day, merchant in shared_txns + unique_txns
            ]
    data_dir = write_tables(tmp_path, ledger_rows=with_row_seq(*rows))
    lineages = catalogue.discover_queries()["account_lineage"](spark, data_dir)
    assert_same_rows(collect_rows(lineages), run_sql_query(data_dir, "account_lineage"))


def test_many_accounts_with_identical_history_form_one_lineage(spark):
    ledger = spark.range(150_000).selectExpr(
        "1L AS household_id",
        "string(id div 3) AS account_name",
        "timestamp_ntz '2026-01-01' AS txn_ts",
        "'Shop' AS merchant",
        "id % 3 AS amount",
        "'' AS original_statement",
    )
    lineages = account_lineage(ledger, make_default_rules(spark).households)
    assert set(collect_rows(lineages, "current_name", "lineage_size")) == {
        ("0", 50_000)
    }


@pytest.mark.parametrize(("own_rows", "linked"), [(0, 2000), (9, 0)])
def test_lineage_avoids_all_pairs_comparison_of_overlapping_accounts(
    spark, monkeypatch, own_rows, linked
):
    # All accounts share three transactions, and each shares one more with each adjacent account.
    ledger = spark.sql(f"""
        SELECT 1L AS household_id, string(id) AS account_name, timestamp_ntz '2026-01-01' AS txn_ts,
               'Shop' AS merchant, 1 AS amount, text AS original_statement
        FROM range(2000) LATERAL VIEW explode(concat(
            array('a', 'b', 'c', string(id), string(id + 1)),
            transform(array_repeat(id, {own_rows}), (own, n) -> concat(own, '/', n)))) AS text
    """)
    pair_counts = []
    original_linked = accounts._linked

    def spy_linked(pairs, *args):
        pair_counts.append(pairs.count())
        return original_linked(pairs, *args)

    monkeypatch.setattr(accounts, "_linked", spy_linked)
    lineages = account_lineage(ledger, make_default_rules(spark).households)
    assert collect_rows(lineages, "lineage_size") == [(linked,)] * linked
    assert sum(pair_counts) <= 2 * 2000


def test_refund_matching_avoids_join_fan_out_across_purchase_days(spark, monkeypatch):
    days = [str(date(2025, 1, 1) + timedelta(offset)) for offset in range(700)]
    ledger = make_ledger(
        spark, *(txn(day, amount) for day in days for amount in (-5, 5))
    )
    join_row_counts = []
    original_lookup = matching.lookup

    def spy_lookup(*args):
        join_row_counts.append(original_lookup(*args).count())
        return original_lookup(*args)

    monkeypatch.setattr(matching, "lookup", spy_lookup)
    matches = matching.refund_matching(
        Books.from_ledger(ledger, make_default_rules(spark))
    )
    assert collect_rows(matches, "days_apart", "match_kind") == [(0, "full")] * len(
        days
    )
    assert max(join_row_counts) <= 2 * len(days)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a dataset with few merchants, days and amounts, so each row has many match candidates."""
    rng = random.Random(4)
    rows = [
        txn(
            str(
                date(2025, 3, 1)
                + timedelta(rng.choice([0, 1, 2, 5, 6, 9, 90, 91, 92, 99, 190]))
            ),
            rng.choice([-1, 1]) * rng.choice([1, 2, 3, rng.randint(4, 60)]),
            rng.choice(["Shop", "Bank", None]),
            rng.choice(["Goods", "Transfer"]),
            rng.choice(["Card", "Card", "Debit", f"Spare {rng.randrange(5)}"]),
            household_id=rng.choice([1, 1, 1, 2, rng.randrange(12)]),
            original_statement=rng.choice("aaab"),
        )
        for _ in range(3000)
    ]
    households = [
        {"household_id": household, "tracked_accounts": ["Card", "Debit"]}
        for household in range(9)
    ]
    folder = tmp_path_factory.mktemp("crowded")
    return write_tables(folder, ledger_rows=with_row_seq(*rows), households=households)
